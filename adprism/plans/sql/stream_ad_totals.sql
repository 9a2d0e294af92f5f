-- uses: build_ads_master
SELECT
    ad_id,
    ad_name,
    n_rows,
    first_date,
    last_date,
    spend,
    impressions,
    link_clicks,
    orders,
    revenue,
    ctr,
    roas,
    reliable
FROM build_ads_master
JOIN (SELECT ad_id, count(*) AS n_rows FROM ad_insights_raw WHERE deleted_at IS NULL GROUP BY ad_id) USING (ad_id)
