-- uses: dated_copies
WITH padded AS (
    SELECT
        copy_id,
        split,
        ' ' || unnest(regexp_extract_all(lower(copy_key), '[^\pZ\t-\r\x1c-\x1f\x85]+')) || ' ' AS word
    FROM dated_copies
),
runs AS (
    SELECT copy_id, split, substr(word, unnest(range(1, length(word) - size + 2)), size) AS term
    FROM padded, range(3, 6) AS sizes (size)
),
counts AS (SELECT copy_id, split, term, count(*) AS tf FROM runs GROUP BY ALL),
vocabulary AS (
    SELECT term, 1 + ln((1 + (SELECT count(*) FROM dated_copies WHERE split = 'train')) / (1 + count(*))) AS idf
    FROM counts
    WHERE split = 'train'
    GROUP BY term
    HAVING count(*) >= 3
    ORDER BY sum(tf) DESC, term
    LIMIT 20000
),
weighted AS (SELECT copy_id, term, (1 + ln(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term))
SELECT
    copy_id,
    coalesce(term, '') AS term,
    coalesce(raw / sqrt(sum(raw * raw) OVER (PARTITION BY copy_id)), 0) AS weight
FROM dated_copies LEFT JOIN weighted USING (copy_id)
