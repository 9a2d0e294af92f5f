-- Each pair's winning record.
WITH files AS (
    SELECT
        file_name,
        CASE WHEN json_valid(content) THEN json_extract(content, '$[*]') END AS records
    FROM panel_vote_files
),
records AS (SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM files)
SELECT
    record ->> 'pair_id' AS pair_id,
    file_name,
    place,
    count(*) OVER (PARTITION BY pair_id) AS n_records,
    record -> 'votes' AS votes
FROM records
WHERE pair_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY file_name DESC, place DESC) = 1
