-- The first line of each ad in the ad-to-creative log.
SELECT * EXCLUDE (seq) FROM ad_creative_map QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY seq) = 1
