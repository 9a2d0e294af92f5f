-- uses: submitted_drafts, text_appeals
SELECT
    draft_id,
    persona_id,
    tenths / 10 AS appeal,
    row_number() OVER (PARTITION BY draft_id ORDER BY tenths DESC, persona_id)::INT AS appeal_rank
FROM submitted_drafts JOIN text_appeals ON text = copy
