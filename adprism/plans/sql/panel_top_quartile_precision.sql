-- uses: panel_scored_history
WITH cuts AS (
    SELECT target, round(quantile_cont(score, 0.75), 3) AS score_p75, quantile_cont(actual, 0.75) AS actual_p75
    FROM panel_scored_history
    GROUP BY target
)
SELECT
    target, score_p75, actual_p75,
    count(*) FILTER (score >= score_p75) AS picked,
    count(*) FILTER (score >= score_p75 AND actual >= actual_p75) AS hits,
    hits / nullif(picked, 0) AS top_quartile_precision
FROM panel_scored_history JOIN cuts USING (target)
GROUP BY target, score_p75, actual_p75
