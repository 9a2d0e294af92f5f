-- uses: load_panel_votes, panel_pair_truth
SELECT
    id AS persona_id,
    count(pair_id) AS votes,
    count(*) FILTER (choice = winner) AS correct,
    correct / nullif(votes, 0) AS accuracy,
    row_number() OVER (ORDER BY accuracy DESC NULLS LAST, id)::INT AS accuracy_rank
FROM personas
LEFT JOIN (FROM load_panel_votes JOIN panel_pair_truth USING (pair_id)) AS judged ON judged.persona_id = id
GROUP BY id
