WITH live AS (
    SELECT
        *,
        CASE WHEN json_valid("json") THEN CASE WHEN json_type("json") = 'OBJECT' THEN "json"::JSON END END AS payload
    FROM ad_insights_raw
    WHERE deleted_at IS NULL
),
texts AS (
    SELECT id, unnest(map_entries(MAP {
        'spend': spend,
        'revenue': revenue,
        'ctr': payload ->> '$.ctr',
        'cpm': payload ->> '$.cpm',
        'cpc': payload ->> '$.cpc',
        'frequency': payload ->> '$.frequency',
        'clicks': payload ->> '$.clicks',
        'plays': payload ->> '$.video_play_actions[0].value',
        '30s': payload ->> '$.video_30_sec_watched_actions[0].value',
        'p25': payload ->> '$.video_p25_watched_actions[0].value',
        'p50': payload ->> '$.video_p50_watched_actions[0].value',
        'p75': payload ->> '$.video_p75_watched_actions[0].value',
        'p95': payload ->> '$.video_p95_watched_actions[0].value',
        'p100': payload ->> '$.video_p100_watched_actions[0].value',
        'watch': payload ->> '$.video_avg_time_watched_actions[0].value',
        'purchase': list_filter(actions, lambda a: (a ->> 'action_type') = 'purchase')[1] ->> 'value',
        'omni': list_filter(actions, lambda a: (a ->> 'action_type') = 'omni_purchase')[1] ->> 'value'
    }), recursive := true)
    FROM (SELECT *, json_extract(payload, '$.actions[*]') AS actions FROM live)
),
numbers AS (
    SELECT id, map(list(key), list(try_cast(trim(value) AS DOUBLE))) AS number
    FROM texts
    WHERE regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(trim(value) AS DOUBLE))
    GROUP BY id
)
SELECT
    id, ad_id, ad_name, campaign, ad_set, date, type, offering_id, account_id,
    number['spend'] AS spend,
    impressions, reach, link_click, unique_link_click, landing_page_view, add_to_cart, orders,
    number['revenue'] AS revenue,
    ad_copy_link,
    payload ->> '$.objective' AS objective,
    number['ctr'] AS ctr_meta,
    number['cpm'] AS cpm,
    number['cpc'] AS cpc,
    number['frequency'] AS frequency,
    number['clicks'] AS clicks_all,
    payload ->> '$.quality_ranking' AS quality_ranking,
    payload ->> '$.engagement_rate_ranking' AS engagement_rate_ranking,
    payload ->> '$.conversion_rate_ranking' AS conversion_rate_ranking,
    number['plays'] AS video_plays,
    number['30s'] AS video_30s,
    number['p25'] AS video_p25,
    number['p50'] AS video_p50,
    number['p75'] AS video_p75,
    number['p95'] AS video_p95,
    number['p100'] AS video_p100,
    number['watch'] AS video_avg_watch_s,
    CASE WHEN number['purchase'] <> 0 THEN number['purchase'] ELSE number['omni'] END AS purchases_meta
FROM live LEFT JOIN numbers USING (id)
