-- Every exported record, and whether it is the first with its id.
-- uses: export_files
WITH records AS (
    SELECT log_name, export_id, account_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM export_files
)
SELECT
    *,
    nullif(record ->> 'id', '') AS id,
    try_cast(regexp_extract(record ->> 'created_time', '^\d{4}-\d\d-\d\d') AS DATE) AS created_time,
    id IS NOT NULL AND row_number() OVER (PARTITION BY log_name, id ORDER BY export_id, place) = 1 AS is_first
FROM records
