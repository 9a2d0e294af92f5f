-- uses: ads_by_copy
WITH launches AS (
    SELECT ad.ad_id, ad.first_date, ad.offering_type, ad.roas, copy_key
    FROM build_ads_with_copy AS ad LEFT JOIN ads_by_copy USING (ad_id)
    WHERE ad.first_date IS NOT NULL
),
history AS (
    SELECT offering_type, copy_key, date, spend, impressions, link_click, orders, revenue
    FROM extract_ad_daily JOIN launches USING (ad_id)
),
evidence AS (
    SELECT ad_id, basis, history.*
    FROM launches AS ad JOIN history ON date < first_date AND date >= first_date - 28,
        (VALUES ('offering'), ('all')) AS b(basis)
    WHERE basis = 'all' OR history.offering_type IS NOT DISTINCT FROM ad.offering_type
    UNION ALL
    SELECT ad_id, 'text', history.*
    FROM launches AS ad JOIN history ON history.copy_key = ad.copy_key AND date < first_date
),
totals AS (
    SELECT
        ad_id, basis, sum(impressions) AS impressions, sum(link_click) AS clicks, sum(coalesce(orders, 0)) AS orders,
        sum(spend::DECIMAL(28, 6))::DOUBLE AS spend, sum(coalesce(revenue, 0)::DECIMAL(28, 6))::DOUBLE AS revenue
    FROM evidence
    GROUP BY ALL
),
qualifying AS (FROM totals WHERE impressions >= 3000 AND spend >= 1000 AND clicks >= 1),
priors AS (
    FROM qualifying WHERE basis <> 'text' QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY basis = 'all') = 1
)
SELECT
    ad_id, first_date, offering_type,
    coalesce(prior.basis, 'none') AS prior_level,
    1000 * prior.spend / prior.impressions AS prior_cpm,
    prior.orders / prior.clicks AS prior_cvr,
    prior.revenue / prior.clicks AS prior_click_value,
    past.basis IS NOT NULL AS known_copy,
    coalesce(past.clicks / past.impressions, prior.clicks / prior.impressions) AS expected_ctr,
    1000 * expected_ctr * prior_click_value / prior_cpm AS expected_roas,
    roas
FROM launches
LEFT JOIN priors AS prior USING (ad_id)
LEFT JOIN (FROM qualifying WHERE basis = 'text') AS past USING (ad_id)
