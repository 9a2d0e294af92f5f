-- uses: build_ads_with_copy
WITH bodies AS (SELECT min(ad_id) AS body_id, copy_body FROM build_ads_with_copy WHERE has_copy GROUP BY copy_body),
occurrences AS (
    SELECT body_id, unnest(regexp_extract_all(lower(copy_body), '[\pL\pN_\x{900}-\x{97F}]{3,}')) AS term FROM bodies
),
counts AS (SELECT body_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
vocabulary AS (
    SELECT term, 1 + ln((1 + (SELECT count(*) FROM bodies)) / (1 + count(*))) AS idf
    FROM counts
    GROUP BY term
    HAVING count(*) >= 2
    ORDER BY sum(tf) DESC, term
    LIMIT 4000
),
weighted AS (SELECT body_id, term, (1 + ln(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term))
SELECT
    body_id,
    coalesce(term, '') AS term,
    coalesce(raw / sqrt(sum(raw * raw) OVER (PARTITION BY body_id)), 0) AS weight
FROM bodies LEFT JOIN weighted USING (body_id)
