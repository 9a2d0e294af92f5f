-- uses: submitted_drafts, text_attributes, segment_value, segment_creative_lift
WITH appeals AS (
    SELECT
        draft_id, group_id, segment, users, rev_share,
        round(100 / (1 + exp(-1.2 * coalesce(sum(lift_pct) FILTER (attribute IN fired), 0) / 100)), 1) AS appeal
    FROM submitted_drafts
    JOIN text_attributes ON text = copy
    LEFT JOIN segment_value ON true
    LEFT JOIN segment_creative_lift USING (segment)
    GROUP BY ALL
)
SELECT
    draft_id,
    group_id,
    sum(users * appeal) / sum(users) AS panel_users,
    sum(rev_share * appeal) / sum(rev_share) AS panel_revenue,
    first(segment ORDER BY appeal DESC, segment) AS best_segment
FROM appeals
GROUP BY draft_id, group_id
