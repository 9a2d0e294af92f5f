-- uses: rank_drafts_by_panel
SELECT group_id, count(*) AS drafts, arg_min(draft_id, draft_rank) AS best_draft_id, max(combined) AS best_score
FROM rank_drafts_by_panel
GROUP BY group_id
