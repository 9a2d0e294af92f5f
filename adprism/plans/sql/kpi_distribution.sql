-- uses: build_ads_master
WITH measured AS (
    UNPIVOT (FROM build_ads_master WHERE reliable)
    ON ctr, cpm, cvr_click_to_order, roas, hook_rate, hold_rate INTO NAME kpi VALUE value
)
SELECT
    kpi,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.9) AS p90,
    max(value) AS max_value
FROM (SELECT unnest(['ctr', 'cpm', 'cvr_click_to_order', 'roas', 'hook_rate', 'hold_rate']) AS kpi)
LEFT JOIN measured USING (kpi)
GROUP BY kpi
