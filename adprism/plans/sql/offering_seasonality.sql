-- uses: extract_ad_daily
WITH months AS (
    SELECT
        type AS offering_type,
        coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
        sum(coalesce(spend, 0)::DECIMAL(28, 6))::DOUBLE AS spend,
        sum(coalesce(link_click, 0))::BIGINT AS link_clicks,
        sum(coalesce(orders, 0))::BIGINT AS orders,
        sum(coalesce(revenue, 0)::DECIMAL(28, 6))::DOUBLE AS revenue
    FROM extract_ad_daily
    GROUP BY ALL
)
SELECT
    *,
    orders / nullif(link_clicks, 0) AS cvr_click_to_order,
    revenue / nullif(spend, 0) AS roas,
    roas / nullif(sum(revenue) OVER offering / nullif(sum(spend) OVER offering, 0), 0) AS roas_index
FROM months
WINDOW offering AS (PARTITION BY offering_type)
