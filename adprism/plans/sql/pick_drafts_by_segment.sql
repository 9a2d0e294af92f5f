-- uses: rank_drafts_by_panel
WITH tastes AS (
    SELECT
        text,
        persona.segment,
        round_even(sum(user_weight * tenths) / sum(user_weight), 0) / 10 AS appeal,
        first(persona.name ORDER BY tenths DESC, persona_id) AS top_persona
    FROM text_appeals JOIN personas AS persona ON persona.id = persona_id
    GROUP BY text, persona.segment
    HAVING sum(user_weight) <> 0
)
SELECT
    draft.group_id,
    segment,
    count(*) OVER (PARTITION BY draft.group_id, segment) AS drafts,
    draft_id AS best_draft_id,
    appeal,
    round(appeal - lead(appeal) OVER ranking, 1) AS gap,
    CASE WHEN gap >= 8 THEN 'clear' WHEN gap >= 3 THEN 'lean' WHEN gap < 3 THEN 'too close to call' END AS verdict,
    top_persona,
    draft_rank > 1 AS differs
FROM submitted_drafts AS draft JOIN (SELECT draft_id, draft_rank FROM rank_drafts_by_panel) USING (draft_id)
JOIN tastes ON text = copy
WINDOW ranking AS (PARTITION BY draft.group_id, segment ORDER BY appeal DESC, "position", draft_id)
QUALIFY row_number() OVER ranking = 1
