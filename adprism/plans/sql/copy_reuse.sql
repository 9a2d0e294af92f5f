-- uses: build_ads_with_copy
SELECT
    count(*) AS ads,
    count(DISTINCT copy_body) AS bodies,
    quantile_cont(copy_len, 0.1) AS len_p10,
    quantile_cont(copy_len, 0.5) AS len_p50,
    quantile_cont(copy_len, 0.9) AS len_p90
FROM build_ads_with_copy
WHERE has_copy
