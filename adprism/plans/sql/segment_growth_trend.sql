-- uses: habit_segments
WITH dated AS (FROM habit_segments WHERE first_quarter IS NOT NULL),
span AS (
    SELECT min(first_quarter) AS from_quarter, max(first_quarter) AS to_quarter
    FROM (SELECT DISTINCT first_quarter FROM dated ORDER BY first_quarter DESC LIMIT 3)
),
counts AS (
    SELECT
        segment, from_quarter, to_quarter,
        count(*) FILTER (first_quarter = from_quarter) AS earlier,
        count(*) FILTER (first_quarter = to_quarter) AS later
    FROM dated, span
    GROUP BY ALL
)
SELECT
    segment, from_quarter, to_quarter,
    100 * earlier / sum(earlier) OVER () AS from_pct,
    100 * later / sum(later) OVER () AS to_pct,
    (to_pct - from_pct) / 2 AS trend
FROM counts
