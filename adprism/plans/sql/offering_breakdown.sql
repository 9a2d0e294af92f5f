-- uses: build_ads_master
WITH totals AS (
    SELECT offering_type, count(*) AS ads, sum(spend::DECIMAL(28, 6))::DOUBLE AS spend, sum(orders)::BIGINT AS orders
    FROM build_ads_master
    GROUP BY offering_type
)
SELECT row_number() OVER (ORDER BY spend DESC, offering_type NULLS LAST)::INT AS spend_rank, *
FROM totals
QUALIFY spend_rank <= 10
