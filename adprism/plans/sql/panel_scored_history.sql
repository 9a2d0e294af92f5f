-- Each copy's panel score and result per target; a target without copies keeps a row of nulls.
-- uses: build_copy_table, text_panel_scores
WITH scored AS (
    SELECT copy_id, combined AS score, ctr, roas
    FROM build_copy_table JOIN text_panel_scores ON text = copy_key
    WHERE combined IS NOT NULL
)
SELECT target, copy_id, score, CASE target WHEN 'ctr' THEN ctr ELSE roas END AS actual
FROM (SELECT unnest(['ctr', 'roas']) AS target) LEFT JOIN scored ON true
