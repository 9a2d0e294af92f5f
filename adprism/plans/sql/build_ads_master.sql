-- uses: extract_ad_daily, parse_ad_names
WITH days AS (
    SELECT *, row_number() OVER (ORDER BY date NULLS FIRST, id) AS recency
    FROM extract_ad_daily
    WHERE ad_id <> ''
),
totals AS (
    SELECT
        ad_id,
        arg_max(ad_name, recency) AS ad_name,
        arg_max(campaign, recency) AS campaign,
        arg_max(ad_set, recency) AS ad_set,
        arg_max(type, recency) AS offering_type,
        arg_max(objective, recency) AS objective,
        arg_max(account_id, recency) AS account_id,
        min(date) AS first_date,
        max(date) AS last_date,
        count(DISTINCT date) AS active_days,
        sum(coalesce(spend, 0)::DECIMAL(28, 6))::DOUBLE AS spend,
        sum(coalesce(impressions, 0))::BIGINT AS impressions,
        max(coalesce(reach, 0)) AS reach,
        sum(coalesce(link_click, 0))::BIGINT AS link_clicks,
        sum(coalesce(unique_link_click, 0))::BIGINT AS unique_link_clicks,
        sum(coalesce(landing_page_view, 0))::BIGINT AS landing_page_views,
        sum(coalesce(add_to_cart, 0))::BIGINT AS add_to_cart,
        sum(coalesce(orders, 0))::BIGINT AS orders,
        sum(coalesce(revenue, 0)::DECIMAL(28, 6))::DOUBLE AS revenue,
        sum(coalesce(video_plays, 0)) AS video_plays,
        sum(coalesce(video_30s, 0)) AS video_30s,
        sum(coalesce(video_p25, 0)) AS video_p25,
        sum(coalesce(video_p50, 0)) AS video_p50,
        sum(coalesce(video_p75, 0)) AS video_p75,
        sum(coalesce(video_p100, 0)) AS video_p100,
        avg(frequency) AS frequency_mean,
        arg_max(quality_ranking, recency) AS quality_ranking,
        arg_max(engagement_rate_ranking, recency) AS engagement_rate_ranking,
        arg_max(conversion_rate_ranking, recency) AS conversion_rate_ranking,
        arg_max(ad_copy_link, recency) AS creative_link
    FROM days
    GROUP BY ad_id
)
SELECT
    totals.*,
    link_clicks / nullif(impressions, 0) AS ctr,
    1000 * spend / nullif(impressions, 0) AS cpm,
    spend / nullif(link_clicks, 0) AS cpc,
    orders / nullif(link_clicks, 0) AS cvr_click_to_order,
    spend / nullif(orders, 0) AS cpa,
    revenue / nullif(spend, 0) AS roas,
    video_p25 / nullif(video_plays, 0) AS hook_rate,
    video_p75 / nullif(video_plays, 0) AS hold_rate,
    video_p100 / nullif(video_plays, 0) AS completion_rate,
    parse_ad_names.* EXCLUDE (ad_name),
    CASE
        WHEN spend > 50000 THEN '50k+'
        WHEN spend > 10000 THEN '10k-50k'
        WHEN spend > 2000 THEN '2k-10k'
        WHEN spend > 500 THEN '500-2k'
        WHEN spend > -1 THEN '<500'
    END AS spend_tier,
    impressions >= 3000 AND spend >= 1000 AS reliable
FROM totals LEFT JOIN parse_ad_names USING (ad_name)
