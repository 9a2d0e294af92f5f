-- uses: extract_ad_daily, extract_attributed_orders, build_ads_master, build_copy_table
WITH stages (dataset, n_rows, n_ads, first_date, last_date, spend, orders, revenue) AS (
    SELECT 'ad_daily', count(*), count(DISTINCT ad_id), min(date), max(date), sum(spend), sum(orders), sum(revenue)
    FROM extract_ad_daily
    UNION ALL
    SELECT 'ads', count(*), count(*), min(first_date), max(last_date), sum(spend), sum(orders), sum(revenue)
    FROM build_ads_master
    UNION ALL
    SELECT 'reliable_ads', count(*), count(*), min(first_date), max(last_date), sum(spend), sum(orders), sum(revenue)
    FROM build_ads_master
    WHERE reliable
    UNION ALL
    SELECT 'copies', count(*), sum(n_ads), min(first_seen), max(first_seen), sum(spend), sum(orders), sum(revenue)
    FROM build_copy_table
)
SELECT * REPLACE (
    coalesce(n_ads, 0)::BIGINT AS n_ads,
    coalesce(spend, 0) AS spend,
    coalesce(orders, 0)::BIGINT AS orders,
    coalesce(revenue, 0) AS revenue
)
FROM stages
UNION ALL
SELECT
    'orders', count(*), NULL, min(created_date)::DATE, max(created_date)::DATE, NULL, count(*),
    coalesce(sum(total_amount), 0)
FROM extract_attributed_orders
