-- uses: ads_by_copy
SELECT
    min(ad_id) AS first_ad_id,
    count(*) AS n_ads,
    avg(ctr) AS mean_ctr,
    stddev_samp(ctr) AS std_ctr,
    std_ctr / nullif(mean_ctr, 0) AS cv
FROM ads_by_copy
WHERE ctr IS NOT NULL
GROUP BY copy_key
HAVING n_ads >= 2
