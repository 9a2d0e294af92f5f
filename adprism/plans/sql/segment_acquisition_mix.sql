-- uses: social_orders, habit_segments
WITH won AS (
    SELECT user_id, segment, year(min(created_date)) || 'Q' || quarter(min(created_date)) AS quarter
    FROM social_orders JOIN habit_segments USING (user_id)
    WHERE created_date IS NOT NULL
    GROUP BY user_id, segment
)
SELECT quarter, segment, count(user_id) AS users, 100 * users / sum(users) OVER (PARTITION BY quarter) AS share_pct
FROM (SELECT DISTINCT quarter FROM won)
CROSS JOIN (SELECT DISTINCT segment FROM won)
LEFT JOIN won USING (quarter, segment)
GROUP BY quarter, segment
