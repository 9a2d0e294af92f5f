-- uses: load_panel_votes
SELECT
    pair_id,
    count(*) AS n_votes,
    sum((weight_users * for_a * 1000000)::BIGINT) / nullif(sum((weight_users * 1000000)::BIGINT), 0) AS share_users,
    sum((weight_revenue * for_a * 1000000)::BIGINT) / nullif(sum((weight_revenue * 1000000)::BIGINT), 0) AS share_rev,
    sum(coalesce(conf, 0)::DECIMAL(18, 6) * (2 * for_a - 1))::DOUBLE AS conf_sum,
    CASE WHEN avg(for_a) > 0.5 THEN 'A' ELSE 'B' END AS panel_majority,
    CASE WHEN share_users > 0.5 THEN 'A' ELSE 'B' END AS panel_users,
    CASE WHEN share_rev > 0.5 THEN 'A' ELSE 'B' END AS panel_rev,
    CASE WHEN conf_sum > 0 THEN 'A' ELSE 'B' END AS panel_conf
FROM (SELECT *, coalesce(choice = 'A', false)::INT AS for_a FROM load_panel_votes)
JOIN personas ON id = persona_id
GROUP BY pair_id
