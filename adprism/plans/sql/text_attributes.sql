-- The scoring flags of each text. The patterns are the words that scoring adds to the profiling cues.
-- uses: text_cues
WITH widened AS (
    SELECT * REPLACE (
        urgency OR regexp_matches(text, '(?i)jaldi') AS urgency,
        social_proof OR regexp_matches(text, '(?i)\p{Nd}{2,}[,\p{Nd}]*[\pZ\t-\r\x1c-\x1f\x85]*devotee') AS social_proof,
        fear_frame OR regexp_matches(text, '(?i)obstacle|blockage') AS fear_frame,
        benefit_frame OR regexp_matches(text, '(?i)peace|shanti') AS benefit_frame
    )
    FROM text_cues
)
SELECT
    *,
    list_where(
        ['urgency', 'social_proof', 'price_mention', 'fear_frame', 'benefit_frame', 'hindi_script', 'long_copy'],
        [urgency, social_proof, price_mention, fear_frame, benefit_frame, hindi_script, long_copy]
    ) AS fired
FROM widened
WHERE text IS NOT NULL
