-- uses: build_copy_table
SELECT
    pair_id,
    CASE WHEN a.ctr > b.ctr THEN 'A' ELSE 'B' END AS winner,
    a.ctr AS ctr_a,
    b.ctr AS ctr_b,
    a.impressions AS impr_a,
    b.impressions AS impr_b
FROM panel_pairs
JOIN build_copy_table AS a ON a.copy_key = side_a.copy
JOIN build_copy_table AS b ON b.copy_key = side_b.copy
