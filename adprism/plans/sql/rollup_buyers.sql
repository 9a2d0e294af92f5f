-- uses: extract_attributed_orders, social_orders
WITH totals AS (
    SELECT
        user_id,
        count(*) AS n_orders,
        coalesce(sum(total_amount), 0) AS total_amount,
        median(total_amount) AS med_amount,
        count(*) FILTER (otype = 'puja') / count(*) AS puja_share,
        count(*) FILTER (plat = 'instagram') / count(*) AS ig_share,
        count(*) FILTER (place = 'reels') / count(*) AS reels_share,
        first(stateinfo ORDER BY same_state DESC, stateinfo) AS state
    FROM (SELECT *, count(stateinfo) OVER (PARTITION BY user_id, stateinfo) AS same_state FROM social_orders)
    GROUP BY user_id
),
won AS (SELECT user_id, min(created_date) AS moment FROM extract_attributed_orders GROUP BY user_id)
SELECT totals.*, year(moment) || 'Q' || quarter(moment) AS first_quarter
FROM totals JOIN won USING (user_id)
