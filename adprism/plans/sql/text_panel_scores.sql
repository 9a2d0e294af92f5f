-- The panel's weighted mean appeals for every text.
-- uses: text_appeals
SELECT
    text,
    sum(user_weight * tenths) / nullif(sum(user_weight), 0) / 10 AS panel_users,
    sum(revenue_weight * tenths) / nullif(sum(revenue_weight), 0) / 10 AS panel_revenue,
    round_even(sum(user_weight * tenths) / nullif(sum(user_weight), 0), 0) / 10 AS combined
FROM text_appeals
GROUP BY text
