-- uses: attribute_orders_to_copy
SELECT
    coalesce(strftime(created_date, '%Y-%m'), 'unknown') AS month,
    count(*) AS orders,
    count(ad_id) AS with_ad,
    count(*) FILTER (has_copy) AS with_copy,
    avg(has_copy::INT) AS copy_share
FROM attribute_orders_to_copy
GROUP BY month
