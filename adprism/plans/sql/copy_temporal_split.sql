-- uses: build_copy_table
WITH days AS (
    SELECT list(first_seen ORDER BY first_seen) AS sorted, 3 * (count(*) - 1) AS fifths
    FROM build_copy_table
    WHERE first_seen IS NOT NULL
),
cut AS (
    SELECT
        sorted[fifths // 5 + 1] AS below,
        coalesce(sorted[fifths // 5 + 2], below) AS above,
        below + ((above - below) * (fifths % 5) // 5)::INT AS cutoff
    FROM days
)
SELECT
    copy_id,
    first_seen,
    cutoff,
    CASE WHEN first_seen < cutoff THEN 'train' WHEN first_seen >= cutoff THEN 'test' END AS split
FROM build_copy_table, cut
