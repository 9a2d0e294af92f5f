-- uses: panel_calls, panel_pair_truth
WITH judged AS (
    SELECT
        method,
        call,
        winner,
        CASE WHEN greatest(ctr_a, ctr_b) >= 2 * least(ctr_a, ctr_b) THEN 'wide' ELSE 'narrow' END AS band
    FROM (UNPIVOT panel_calls ON panel_majority, panel_users, panel_rev, panel_conf INTO NAME method VALUE call)
    JOIN panel_pair_truth USING (pair_id)
)
SELECT
    methods.method,
    gap_band,
    count(call) AS pairs,
    count(*) FILTER (call = winner) AS correct,
    correct / nullif(pairs, 0) AS accuracy
FROM (SELECT unnest(['panel_majority', 'panel_users', 'panel_rev', 'panel_conf']) AS method) AS methods
CROSS JOIN (SELECT unnest(['wide', 'narrow', 'all']) AS gap_band)
LEFT JOIN judged ON judged.method = methods.method AND gap_band IN (band, 'all')
GROUP BY methods.method, gap_band
