-- uses: ads_by_copy
WITH counted AS (
    SELECT
        *,
        count(offering_type) OVER (PARTITION BY copy_key, offering_type) AS same_offering,
        count(language) OVER (PARTITION BY copy_key, language) AS same_language,
        count(format) OVER (PARTITION BY copy_key, format) AS same_format,
        count(call_to_action_type) OVER (PARTITION BY copy_key, call_to_action_type) AS same_cta
    FROM ads_by_copy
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
        first(call_to_action_type ORDER BY same_cta DESC, call_to_action_type) AS cta,
        arg_min(copy_title, ad_id) AS title
    FROM counted
    GROUP BY copy_key
)
SELECT *, clicks / impressions AS ctr, revenue / spend AS roas
FROM pooled
WHERE impressions >= 3000 AND spend >= 1000
