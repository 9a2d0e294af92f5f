-- uses: build_ads_master, tag_ad_themes
WITH totals AS (
    SELECT theme, count(*) AS ads, sum(spend) AS spend, sum(orders)::BIGINT AS orders, sum(revenue) AS revenue
    FROM build_ads_master JOIN tag_ad_themes USING (ad_id)
    GROUP BY theme
)
SELECT
    *,
    spend / nullif(sum(spend) OVER (), 0) AS spend_share,
    spend / nullif(orders, 0) AS cpa,
    revenue / nullif(spend, 0) AS roas,
    row_number() OVER (ORDER BY spend DESC, theme)::INT AS spend_rank
FROM totals
