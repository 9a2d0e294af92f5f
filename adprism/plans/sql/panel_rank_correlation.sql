-- uses: panel_scored_history
WITH ranks AS (
    SELECT
        target,
        copy_id,
        rank() OVER by_score + count(*) OVER by_score AS x,
        rank() OVER by_actual + count(*) OVER by_actual AS y
    FROM panel_scored_history
    WINDOW by_score AS (PARTITION BY target ORDER BY score), by_actual AS (PARTITION BY target ORDER BY actual)
)
SELECT target, count(copy_id) AS copies, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
FROM ranks
GROUP BY target
