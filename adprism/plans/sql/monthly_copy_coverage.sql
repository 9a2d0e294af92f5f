-- uses: build_ads_with_copy
SELECT
    coalesce(strftime(first_date, '%Y-%m'), 'unknown') AS month,
    count(*) AS ads,
    count(*) FILTER (has_copy) AS with_copy,
    round_even(100 * with_copy / ads, 0)::INT AS pct
FROM build_ads_with_copy
GROUP BY month
