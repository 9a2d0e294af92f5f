-- uses: export_records
SELECT
    id AS ad_id,
    record ->> 'name' AS ad_name,
    record ->> 'creative_id' AS creative_id,
    created_time,
    account_id,
    export_id
FROM export_records
WHERE log_name = 'ad_map' AND is_first
