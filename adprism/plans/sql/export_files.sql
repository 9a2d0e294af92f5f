-- Each distinct export file with its records; null where the file is unreadable.
WITH files AS (
    SELECT DISTINCT 'ad_map' AS log_name, export_id, account_id, content, '$.ad_entities' AS path FROM ad_entity_exports
    UNION ALL
    SELECT DISTINCT 'creatives', export_id, NULL, content, '$.ad_creatives' FROM creative_exports
),
opened AS (
    SELECT *, CASE WHEN json_valid(content) THEN json_extract_string(content, path) END AS held FROM files
)
SELECT
    log_name,
    export_id,
    account_id,
    CASE WHEN json_valid(held) THEN
        CASE WHEN json_type(held) = 'ARRAY' THEN json_extract(held, '$[*]') END
    END AS records
FROM opened
