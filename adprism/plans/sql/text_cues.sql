-- The profiling flags of each text. The patterns are the persuasion cues.
-- uses: text_structure
SELECT
    text,
    has_urgency = 1 AS urgency,
    has_social_proof = 1 OR regexp_matches(text, '(?i)\p{Nd}{2,}[,\p{Nd}]*[\pZ\t-\r\x1c-\x1f\x85]*(log|people)')
        AS social_proof,
    has_price = 1 AS price_mention,
    regexp_matches(text, '(?i)black magic|negative energ|shatru|enem|dosh|kaal|संकट|शत्रु|काला जादू|भय|dushman')
        AS fear_frame,
    regexp_matches(text, '(?i)blessing|prosperit|wealth|success|growth|समृद्धि|सफलता|धन|विजय|victory') AS benefit_frame,
    pct_devanagari > 0.3 AS hindi_script,
    len_chars > 700 AS long_copy
FROM text_structure
