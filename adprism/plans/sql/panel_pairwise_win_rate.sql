-- uses: panel_scored_history
SELECT
    i.target,
    count(j.copy_id) AS pairs,
    count(*) FILTER ((i.score > j.score) = (i.actual > j.actual)) AS wins,
    wins / nullif(pairs, 0) AS win_rate
FROM panel_scored_history AS i
LEFT JOIN panel_scored_history AS j
    ON i.target = j.target AND abs(i.actual - j.actual) >= 0.2 * greatest(abs(i.actual), abs(j.actual), 1e-9)
GROUP BY i.target
