-- uses: build_ads_master
SELECT
    row_number() OVER (ORDER BY roas DESC, ad_id)::INT AS roas_rank,
    ad_id, ad_name, offering_type, spend, revenue, impressions, orders, ctr, roas
FROM build_ads_master
WHERE reliable
QUALIFY roas_rank <= 20
