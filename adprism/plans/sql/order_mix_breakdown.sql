-- uses: social_orders
SELECT
    coalesce(otype, 'unknown') AS otype,
    plat,
    place,
    count(*) AS orders,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(total_amount), 0) AS revenue,
    median(total_amount) AS median_amount,
    count(*) FILTER (is_repeat_order) / count(*) AS repeat_share
FROM social_orders
GROUP BY ALL
