-- uses: social_orders, build_ads_with_copy
SELECT
    id, user_id, created_date, total_amount, plat, otype, place, ad_id, format, creative_id, copy_len,
    coalesce(has_copy, false) AS has_copy
FROM social_orders
LEFT JOIN (FROM build_ads_with_copy QUALIFY row_number() OVER (PARTITION BY ad_name ORDER BY ad_id) = 1)
    ON ad_name = adname
