-- uses: build_ads_master
SELECT
    row_number() OVER (ORDER BY count(*) DESC, language NULLS LAST)::INT AS size_rank,
    language,
    count(*) AS ads,
    median(roas) AS median_roas
FROM build_ads_master
WHERE reliable
GROUP BY language
