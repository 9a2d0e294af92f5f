-- uses: panel_scored_history, build_copy_table
WITH scored AS (
    SELECT panel_scored_history.*, coalesce(offering_type, 'unknown') AS offering_type
    FROM panel_scored_history JOIN build_copy_table USING (copy_id)
)
SELECT
    i.target,
    i.offering_type,
    count(j.copy_id) AS pairs,
    count(*) FILTER ((i.score > j.score) = (i.actual > j.actual)) AS wins,
    wins / nullif(pairs, 0) AS win_rate
FROM scored AS i
LEFT JOIN scored AS j
    ON i.target = j.target
    AND i.offering_type = j.offering_type
    AND abs(i.actual - j.actual) >= 0.2 * greatest(abs(i.actual), abs(j.actual), 1e-9)
GROUP BY i.target, i.offering_type
