-- uses: first_ad_mappings, first_creatives
WITH days AS (
    SELECT 1 AS version, * FROM ad_insights_raw WHERE date < '2026-07-04' AND coalesce(deleted_at >= '2026-07-04', true)
    UNION ALL
    SELECT 2, * FROM ad_insights_raw WHERE deleted_at IS NULL
),
texts AS (
    SELECT
        days.*,
        regexp_replace(body, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS copy_key,
        list_transform([spend, revenue], lambda text: CASE
            WHEN regexp_full_match(trim(text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(trim(text) AS DOUBLE)) THEN try_cast(trim(text) AS DOUBLE)::DECIMAL(28, 6)
            ELSE 0
        END) AS money
    FROM days JOIN first_ad_mappings AS mapping USING (ad_id)
    JOIN first_creatives AS creative ON creative.id = mapping.creative_id
),
pooled AS (
    SELECT
        version, copy_key, min(ad_id) AS copy_id, min(date) AS first_seen, count(DISTINCT ad_id) AS n_ads,
        sum(money[1])::DOUBLE AS spend,
        sum(money[2])::DOUBLE AS revenue,
        sum(coalesce(impressions, 0))::BIGINT AS impressions,
        sum(coalesce(link_click, 0))::BIGINT AS clicks,
        sum(coalesce(orders, 0))::BIGINT AS orders
    FROM texts
    WHERE copy_key <> ''
    GROUP BY ALL
),
copies AS (
    SELECT
        *,
        list_sort(list(first_seen) FILTER (first_seen IS NOT NULL) OVER (PARTITION BY version)) AS sorted,
        3 * (count(first_seen) OVER (PARTITION BY version) - 1) AS fifths
    FROM pooled
    WHERE impressions >= 3000 AND spend >= 1000
),
editions AS (
    SELECT
        *,
        sorted[fifths // 5 + 1] AS below,
        below + ((coalesce(sorted[fifths // 5 + 2], below) - below) * (fifths % 5) // 5)::INT AS cutoff,
        CASE WHEN first_seen < cutoff THEN 'train' WHEN first_seen >= cutoff THEN 'test' END AS split,
        concat_ws(' ', n_ads, impressions, clicks, orders, split) AS state
    FROM copies
)
SELECT
    coalesce(b.copy_id, a.copy_id) AS copy_id,
    CASE
        WHEN a.state IS NULL THEN 'added'
        WHEN b.state IS NULL THEN 'removed'
        WHEN a.state = b.state THEN 'unchanged'
        ELSE 'updated'
    END AS change,
    a.n_ads AS old_n_ads, b.n_ads AS new_n_ads,
    a.impressions AS old_impressions, b.impressions AS new_impressions,
    a.clicks AS old_clicks, b.clicks AS new_clicks,
    a.orders AS old_orders, b.orders AS new_orders,
    a.clicks / a.impressions AS old_ctr, b.clicks / b.impressions AS new_ctr,
    a.revenue / a.spend AS old_roas, b.revenue / b.spend AS new_roas,
    a.split AS old_split, b.split AS new_split
FROM (FROM editions WHERE version = 1) AS a FULL JOIN (FROM editions WHERE version = 2) AS b USING (copy_key)
