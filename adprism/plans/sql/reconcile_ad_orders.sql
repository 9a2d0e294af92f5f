-- uses: build_ads_master, social_orders
WITH entries AS (
    SELECT ad.ad_name, date, true AS tracked, day.spend, day.orders, day.revenue, purchases_meta
    FROM extract_ad_daily AS day JOIN build_ads_master AS ad USING (ad_id)
    UNION ALL BY NAME
    SELECT adname AS ad_name, created_date::DATE AS date, false AS tracked, total_amount FROM social_orders
),
totals AS (
    SELECT
        ad_name,
        coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
        CASE WHEN bool_and(tracked) THEN 'ads_only' WHEN bool_or(tracked) THEN 'both' ELSE 'shop_only' END AS status,
        sum(coalesce(spend, 0)::DECIMAL(28, 6))::DOUBLE AS spend,
        sum(coalesce(orders, 0))::BIGINT AS tracked_orders,
        sum(coalesce(revenue, 0)::DECIMAL(28, 6))::DOUBLE AS tracked_revenue,
        sum(coalesce(purchases_meta, 0)) AS platform_purchases,
        count(*) FILTER (NOT tracked) AS shop_orders,
        sum(coalesce(total_amount, 0)::DECIMAL(28, 6))::DOUBLE AS shop_revenue
    FROM entries
    WHERE ad_name <> ''
    GROUP BY ALL
)
SELECT
    *,
    shop_orders - tracked_orders AS order_gap,
    tracked_revenue / nullif(spend, 0) AS tracked_roas,
    shop_revenue / nullif(spend, 0) AS shop_roas
FROM totals
