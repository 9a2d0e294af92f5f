WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS split(piece)
), occurrences AS (
    SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM pieces, range(1, 5) AS sizes(size)
), counts AS (
    SELECT lang, size, words, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT lang, size, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE size > 1 AND f >= 30
), inner_phrases AS (
    SELECT lang, words[start:start + width - 1] AS words, a
    FROM candidates, range(1, 4) AS starts(start), range(2, 4) AS widths(width)
    WHERE width < size AND start + width - 1 <= size
), cuts AS (
    SELECT *, words[:cut] AS head, words[cut + 1:] AS rest FROM candidates, range(1, 4) AS places(cut) WHERE cut < size
), weakest AS (
    SELECT c.lang, c.words, c.phrase, c.a, head.f AS l, rest.f AS r,
        (2000000::HUGEINT * c.a // (l + r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.head
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, c.cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest w JOIN totals USING (lang)
WHERE NOT EXISTS (FROM inner_phrases i WHERE i.lang = w.lang AND i.words = w.words AND 100 * i.a >= 80 * w.a)
QUALIFY rank <= 2000
