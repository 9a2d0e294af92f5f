-- uses: dated_copies
WITH held_out AS (FROM dated_copies WHERE split = 'test')
SELECT a.copy_id, a.offering_type, a.ctr, count(b.copy_id) AS partners, count(*) FILTER (a.ctr > b.ctr) AS beats
FROM held_out AS a
LEFT JOIN held_out AS b
    ON a.offering_type IS NOT DISTINCT FROM b.offering_type
    AND a.copy_id <> b.copy_id
    AND abs(a.ctr - b.ctr) >= 0.2 * greatest(a.ctr, b.ctr)
GROUP BY ALL
