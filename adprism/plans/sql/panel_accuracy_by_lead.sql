-- uses: build_copy_table, text_panel_scores
WITH scored AS (
    SELECT copy_id, offering_type, ctr, round(10 * combined) AS tenths
    FROM build_copy_table JOIN text_panel_scores ON text = copy_key
    WHERE combined IS NOT NULL
),
candidates AS (
    SELECT
        abs(a.tenths - b.tenths) / 10 AS lead,
        if(greatest(a.ctr, b.ctr) >= 2 * least(a.ctr, b.ctr), 'wide', 'narrow') AS gap_band,
        sign(a.tenths - b.tenths) * sign(a.ctr - b.ctr) AS agreement
    FROM scored AS a JOIN scored AS b ON a.offering_type IS NOT DISTINCT FROM b.offering_type AND a.copy_id < b.copy_id
    WHERE abs(a.ctr - b.ctr) >= 0.2 * greatest(a.ctr, b.ctr)
),
bands AS (
    FROM (VALUES (0, 1), (1, 3), (3, 5), (5, 8), (8, 12), (12, NULL)) AS leads(min_lead, next_lead),
        (VALUES ('wide'), ('narrow')) AS gaps(gap_band)
)
SELECT
    min_lead,
    bands.gap_band,
    count(lead) AS pairs,
    count(*) FILTER (agreement <> 0) AS decided,
    count(*) FILTER (agreement > 0) AS correct,
    correct / nullif(decided, 0) AS accuracy
FROM bands LEFT JOIN candidates
    ON candidates.gap_band = bands.gap_band AND lead >= min_lead AND coalesce(lead < next_lead, true)
GROUP BY min_lead, bands.gap_band
