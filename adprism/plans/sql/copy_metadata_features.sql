-- uses: dated_copies, text_structure
WITH measures AS (
    SELECT copy_id, split, text_structure.* EXCLUDE (text), ln(1 + n_ads) AS log_n_ads
    FROM dated_copies JOIN text_structure ON text = copy_key
),
labels AS (
    SELECT copy_id, copy_key, split, category || '=' || level AS feature
    FROM (UNPIVOT dated_copies ON offering_type, language, fmt, cta INTO NAME category VALUE level)
),
levels AS (
    SELECT feature
    FROM labels
    WHERE split = 'train'
    GROUP BY feature
    QUALIFY row_number() OVER (PARTITION BY split_part(feature, '=', 1) ORDER BY min(copy_key)) <= 8
)
SELECT copy_id, feature, split, value::DOUBLE AS value
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (copy_id, split)) INTO NAME feature VALUE value)
UNION ALL
SELECT copy_id, feature, dated_copies.split, (labels.split IS NOT NULL)::DOUBLE
FROM dated_copies CROSS JOIN levels LEFT JOIN labels USING (copy_id, feature)
