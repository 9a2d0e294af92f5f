-- uses: extract_ad_daily, extract_attributed_orders
WITH facts AS (
    SELECT 'ad_daily' AS dataset, id, raw.date, deleted_at, live.revenue
    FROM ad_insights_raw AS raw LEFT JOIN extract_ad_daily AS live USING (id)
    UNION ALL
    SELECT 'orders', id, raw.created_date::DATE, deleted_at, live.total_amount
    FROM orders_raw AS raw LEFT JOIN extract_attributed_orders AS live USING (id)
),
states AS (
    SELECT
        *,
        min(id) FILTER (date >= '2026-07-04') OVER (PARTITION BY dataset) AS mark,
        coalesce(id < mark, true) AND coalesce(deleted_at >= '2026-07-04', true) AS was_stored,
        deleted_at IS NULL AS is_stored
    FROM facts
)
SELECT
    dataset,
    coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (is_stored AND NOT was_stored) AS added,
    count(*) FILTER (was_stored AND NOT is_stored) AS removed,
    count(*) FILTER (is_stored) AS rows_after,
    added + removed > 0 AS rewritten,
    sum(coalesce(revenue, 0)::DECIMAL(28, 6))::DOUBLE AS revenue
FROM states
WHERE was_stored OR is_stored
GROUP BY dataset, month
