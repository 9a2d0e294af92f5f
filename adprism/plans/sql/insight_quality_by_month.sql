-- uses: extract_ad_daily
WITH checked AS (
    SELECT
        raw.*,
        deleted_at IS NULL AS live,
        live AND raw.ad_id <> '' AND raw.date IS NOT NULL AS is_ad_day,
        (raw.spend IS NOT NULL AND typed.spend IS NULL) OR (raw.revenue IS NOT NULL AND typed.revenue IS NULL) AS junk,
        CASE WHEN json_valid("json") THEN json_type("json") = 'OBJECT' ELSE false END AS readable
    FROM ad_insights_raw AS raw LEFT JOIN extract_ad_daily AS typed USING (id)
)
SELECT
    coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
    count(*) AS n_rows,
    count(deleted_at) AS deleted,
    count(*) FILTER (live AND coalesce(ad_id, '') = '') AS no_ad_id,
    count(*) FILTER (live AND account_id IS NULL) AS no_account,
    count(*) FILTER (live AND junk) AS bad_money,
    count(*) FILTER (live AND NOT readable) AS bad_payload,
    count(*) FILTER (is_ad_day) - count(DISTINCT (ad_id, date, offering_id)) FILTER (is_ad_day) AS extra_rows
FROM checked
GROUP BY month
