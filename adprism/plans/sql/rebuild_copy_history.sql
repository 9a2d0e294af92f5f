-- uses: build_ads_master, append_ad_map, append_creatives
WITH texts AS (
    SELECT
        ad.*,
        regexp_replace(body, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS copy_key,
        title,
        call_to_action_type AS cta,
        mapping.is_new OR creative.is_new AS recovered
    FROM build_ads_master AS ad
    JOIN append_ad_map AS mapping USING (ad_id)
    JOIN append_creatives AS creative ON creative.id = mapping.creative_id
),
counted AS (
    SELECT
        *,
        count(offering_type) OVER (PARTITION BY copy_key, offering_type) AS same_offering,
        count(language) OVER (PARTITION BY copy_key, language) AS same_language,
        count(format) OVER (PARTITION BY copy_key, format) AS same_format,
        count(cta) OVER (PARTITION BY copy_key, cta) AS same_cta
    FROM texts
    WHERE copy_key <> ''
),
pooled AS (
    SELECT
        min(ad_id) AS copy_id,
        copy_key,
        min(first_date) AS first_seen,
        count(*) AS n_ads,
        sum(spend::DECIMAL(28, 6))::DOUBLE AS spend,
        sum(impressions)::BIGINT AS impressions,
        sum(link_clicks)::BIGINT AS clicks,
        sum(orders)::BIGINT AS orders,
        sum(revenue::DECIMAL(28, 6))::DOUBLE AS revenue,
        first(offering_type ORDER BY same_offering DESC, offering_type) AS offering_type,
        first(language ORDER BY same_language DESC, language) AS language,
        first(format ORDER BY same_format DESC, format) AS fmt,
        first(cta ORDER BY same_cta DESC, cta) AS cta,
        arg_min(title, ad_id) AS title,
        count(*) FILTER (recovered) AS recovered_ads
    FROM counted
    GROUP BY copy_key
)
SELECT * EXCLUDE (recovered_ads), clicks / impressions AS ctr, revenue / spend AS roas, recovered_ads
FROM pooled
WHERE impressions >= 3000 AND spend >= 1000
