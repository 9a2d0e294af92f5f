-- uses: first_creatives, text_cues
SELECT id AS creative_id, cues.* EXCLUDE (text)
FROM first_creatives
LEFT JOIN (FROM text_cues WHERE regexp_matches(text, '[^\pZ\t-\r\x1c-\x1f\x85]')) AS cues ON text = body
