-- uses: panel_calls, panel_pair_truth
WITH dated AS (
    SELECT pair_id, winner, panel_users, greatest(a.first_seen, b.first_seen) AS day
    FROM panel_pairs JOIN panel_pair_truth USING (pair_id) JOIN panel_calls USING (pair_id)
    JOIN build_copy_table AS a ON a.copy_key = side_a.copy AND a.first_seen IS NOT NULL
    JOIN build_copy_table AS b ON b.copy_key = side_b.copy AND b.first_seen IS NOT NULL
),
cut AS (
    SELECT
        sorted[fifths // 5 + 1] AS below,
        below + ((coalesce(sorted[fifths // 5 + 2], below) - below) * (fifths % 5) // 5)::INT AS cutoff
    FROM (SELECT list(day ORDER BY day) AS sorted, 3 * (count(*) - 1) AS fifths FROM dated)
),
ballots AS (SELECT *, day < cutoff AS is_train FROM load_panel_votes JOIN dated USING (pair_id), cut),
records AS (
    SELECT
        id AS persona_id,
        count(*) FILTER (is_train) AS train_votes,
        count(*) FILTER (is_train AND choice = winner) AS train_correct,
        count(*) FILTER (NOT is_train) AS test_votes,
        count(*) FILTER (NOT is_train AND choice = winner) AS test_correct,
        round(greatest(ln((train_correct + 1) / (train_votes - train_correct + 1)), 0), 6) AS new_weight
    FROM personas LEFT JOIN ballots ON ballots.persona_id = id
    GROUP BY id
),
recalled AS (
    SELECT
        winner,
        panel_users,
        if(sum(new_weight::DECIMAL(9, 6) * if(choice = 'A', 1, -1)) > 0, 'A', 'B') AS new_call
    FROM ballots JOIN records USING (persona_id)
    WHERE NOT is_train
    GROUP BY pair_id, winner, panel_users
)
FROM records, (
    SELECT
        count(*) AS test_pairs,
        avg((panel_users = winner)::INT) AS old_accuracy,
        avg((new_call = winner)::INT) AS new_accuracy
    FROM recalled
)
