-- uses: first_creatives, text_structure
SELECT id AS creative_id, text_structure.* EXCLUDE (text)
FROM first_creatives JOIN text_structure ON text = coalesce(body, '')
