-- uses: extract_ad_daily, first_ad_mappings
SELECT
    id, ad_id, date, offering_id,
    CASE type WHEN 'puja' THEN 'pooja' WHEN 'chadhawa' THEN 'chadhaava' ELSE type END AS type,
    coalesce(day.account_id, mapping.account_id) AS account_id,
    spend, impressions, link_click, orders, revenue,
    count(*) OVER delivery AS merged_rows,
    day.account_id IS NULL AND mapping.account_id IS NOT NULL AS account_filled
FROM extract_ad_daily AS day LEFT JOIN first_ad_mappings AS mapping USING (ad_id)
WHERE ad_id <> ''
WINDOW delivery AS (PARTITION BY ad_id, date, offering_id, spend, impressions, link_click)
QUALIFY row_number() OVER (delivery ORDER BY orders DESC NULLS LAST, revenue DESC NULLS LAST, id DESC) = 1
