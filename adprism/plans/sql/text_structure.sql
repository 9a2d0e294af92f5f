-- The ranker's structural features of each text. The patterns are its selling cues.
-- uses: known_texts
SELECT
    text,
    length(text) AS len_chars,
    len(string_split(text, chr(10))) AS n_lines,
    len(regexp_extract_all(text, '[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}]')) AS n_emoji,
    len(regexp_extract_all(text, '[\x{2705}\x{2611}\x{2714}\x{2022}\x{1F4FF}\x{1F549}]')) AS n_bullets,
    len(regexp_extract_all(text, '\?')) AS n_questions,
    len(regexp_extract_all(text, '!')) AS n_exclaim,
    len(regexp_extract_all(text, '[\x{900}-\x{97F}]')) / greatest(len_chars, 1) AS pct_devanagari,
    regexp_matches(text, '(?i)limited|last chance|don.t miss|today|tonight|hurry|only \p{Nd}|rare|अंतिम|आज|सिर्फ')::INT
        AS has_urgency,
    regexp_matches(text, '(?i)devotees|families|celebrit|vip|builders|\p{Nd}{2,}[,\p{Nd}]* (log|people)|हज़ार|लाख')::INT
        AS has_social_proof,
    regexp_matches(text, '(?i)₹|rs\.?[\pZ\t-\r\x1c-\x1f\x85]?\p{Nd}|/-')::INT AS has_price,
    regexp_matches(text, '(?i)book now')::INT AS has_book_now,
    regexp_matches(text, '(?i)name|gotra|नाम|गोत्र')::INT AS mentions_name_gotra
FROM known_texts
