-- uses: export_files, export_records
WITH logged AS (
    SELECT DISTINCT 'ad_map' AS log_name, ad_id AS id FROM ad_creative_map
    UNION ALL
    SELECT DISTINCT 'creatives', id FROM creatives
),
per_file AS (
    SELECT
        file.log_name,
        file.export_id,
        bool_or(file.records IS NOT NULL) AS readable,
        count(entry.place) AS offered,
        count(entry.place) - count(entry.id) AS rejected,
        count(*) FILTER (entry.is_first AND logged.id IS NULL) AS added,
        min(created_time) FILTER (file.log_name = 'ad_map') AS min_created,
        max(created_time) FILTER (file.log_name = 'ad_map') AS max_created
    FROM export_files AS file
    LEFT JOIN export_records AS entry USING (log_name, export_id)
    LEFT JOIN logged ON logged.log_name = file.log_name AND logged.id = entry.id
    GROUP BY ALL
)
SELECT
    log_name, export_id, readable, offered, rejected, added,
    (SELECT count(*) FROM logged WHERE logged.log_name = per_file.log_name)
        + (sum(added) OVER (PARTITION BY log_name ORDER BY export_id))::BIGINT AS total_held,
    min_created, max_created
FROM per_file
