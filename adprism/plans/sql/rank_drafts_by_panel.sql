-- uses: submitted_drafts, text_panel_scores
SELECT
    draft_id,
    group_id,
    coalesce(label, CASE WHEN "position" BETWEEN 0 AND 25 THEN 'Copy ' || chr(65 + "position") END) AS label,
    panel_users,
    panel_revenue,
    combined,
    (row_number() OVER ranking)::INT AS draft_rank,
    lead(draft_id) OVER ranking AS next_draft_id,
    round(combined - lead(combined) OVER ranking, 1) AS gap,
    CASE WHEN gap >= 8 THEN 'clear' WHEN gap >= 3 THEN 'lean' WHEN gap < 3 THEN 'too close to call' END AS verdict
FROM submitted_drafts LEFT JOIN text_panel_scores ON text = copy
WINDOW ranking AS (PARTITION BY group_id ORDER BY combined DESC NULLS LAST, "position", draft_id)
