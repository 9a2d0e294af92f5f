-- uses: text_attributes
SELECT DISTINCT
    draft_id,
    text_attributes.* EXCLUDE (text, fired),
    CASE WHEN len(fired) = 0 THEN 'none' ELSE array_to_string(fired, ',') END AS fired
FROM copy_drafts JOIN text_attributes ON text = coalesce(copy, '')
