SELECT * EXCLUDE (deleted_at) REPLACE (CASE WHEN isfinite(total_amount) THEN total_amount END AS total_amount)
FROM orders_raw
WHERE deleted_at IS NULL
