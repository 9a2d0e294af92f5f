-- uses: vote_records, load_panel_votes
SELECT
    pair_id,
    vote_records.file_name,
    n_records,
    count(*) FILTER (choice = 'A') AS votes_a,
    count(persona_id) - votes_a AS votes_b,
    CASE WHEN votes_a > votes_b THEN 'A' WHEN votes_b > 0 THEN 'B' END AS panel_majority
FROM vote_records
LEFT JOIN (FROM load_panel_votes WHERE persona_id IN (SELECT id FROM personas)) USING (pair_id)
GROUP BY pair_id, vote_records.file_name, n_records
