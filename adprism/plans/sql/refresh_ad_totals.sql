-- uses: build_ads_master
WITH marked AS (
    SELECT
        ad_id,
        deleted_at IS NULL AS live,
        coalesce(date < DATE '2026-06-01' AND (live OR deleted_at >= TIMESTAMP '2026-06-01'), false) AS loaded_first
    FROM ad_insights_raw
    WHERE ad_id <> ''
),
changes AS (
    SELECT
        ad_id,
        CASE
            WHEN NOT bool_or(loaded_first) THEN 'inserted'
            WHEN NOT bool_or(live) THEN 'deleted'
            WHEN bool_or(live <> loaded_first) THEN 'updated'
            ELSE 'unchanged'
        END AS change,
        count(*) FILTER (live) AS n_rows
    FROM marked
    WHERE live OR loaded_first
    GROUP BY ad_id
)
SELECT
    changes.*,
    coalesce(spend, 0) AS spend,
    coalesce(impressions, 0) AS impressions,
    coalesce(link_clicks, 0) AS link_clicks,
    coalesce(orders, 0) AS orders,
    coalesce(revenue, 0) AS revenue,
    ctr,
    coalesce(reliable, false) AS reliable
FROM changes LEFT JOIN build_ads_master USING (ad_id)
