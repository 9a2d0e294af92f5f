-- Orders from the social platforms. The lists are the spellings of their tracking tags.
-- uses: extract_attributed_orders
SELECT
    *,
    CASE WHEN lower(ad_platform) IN ('fb', 'facebook') THEN 'facebook' ELSE 'instagram' END AS plat,
    CASE WHEN order_type = 'chadawa' THEN 'chadhawa' ELSE order_type END AS otype,
    CASE
        WHEN replace(lower(placement), 'mobile_', '') IN ('reels', 'feed', 'stories')
            THEN replace(lower(placement), 'mobile_', '')
        ELSE 'unknown'
    END AS place
FROM extract_attributed_orders
WHERE lower(ad_platform) IN ('fb', 'facebook', 'ig', 'instagram')
