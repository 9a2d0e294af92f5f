-- uses: attribute_orders_to_copy, copy_cue_flags, habit_segments
WITH flags AS (
    SELECT segment, copy_cue_flags.* EXCLUDE (creative_id)
    FROM attribute_orders_to_copy JOIN habit_segments USING (user_id) JOIN copy_cue_flags USING (creative_id)
    WHERE has_copy
),
counts AS (
    SELECT
        segment,
        attribute,
        count(*) AS orders,
        count(*) FILTER (flag) AS flagged,
        sum(count(*)) OVER (PARTITION BY attribute) AS all_orders,
        sum(count(*) FILTER (flag)) OVER (PARTITION BY attribute) AS all_flagged
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (segment)) INTO NAME attribute VALUE flag)
    GROUP BY segment, attribute
)
SELECT
    segment, attribute, orders, flagged,
    flagged / orders AS share,
    all_flagged / all_orders AS baseline,
    round_even(100 * flagged * all_orders / nullif(orders * all_flagged, 0), 0)::BIGINT - 100 AS lift_pct
FROM counts
