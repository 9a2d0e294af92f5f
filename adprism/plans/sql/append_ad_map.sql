-- uses: first_ad_mappings, stream_ad_map_exports
SELECT *, false AS is_new FROM first_ad_mappings
UNION ALL
SELECT * EXCLUDE (export_id), true FROM stream_ad_map_exports WHERE ad_id NOT IN (SELECT ad_id FROM ad_creative_map)
