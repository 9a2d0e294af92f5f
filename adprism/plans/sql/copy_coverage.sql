-- uses: build_ads_with_copy
SELECT
    scope,
    count(ad_id) AS ads,
    count(creative_id) AS mapped,
    count(*) FILTER (has_copy) AS with_copy,
    mapped / nullif(ads, 0) AS mapped_share,
    with_copy / nullif(ads, 0) AS copy_share
FROM (SELECT unnest(['all', 'reliable']) AS scope) LEFT JOIN build_ads_with_copy ON scope = 'all' OR reliable
GROUP BY scope
