-- Each language's strongest phrases of 2 to 5 words, scored by their weakest cut.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT
            coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY lang, phrase
    HAVING count(*) >= 100
),
cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, first_part.f AS l, rest.f AS r, n, k,
        (1000 * c.f::HUGEINT * n) // (first_part.f::HUGEINT * rest.f) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS c
    JOIN totals USING (lang)
    JOIN counts AS first_part ON first_part.lang = c.lang AND first_part.words = c.words[1:k]
    JOIN counts AS rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    WHERE NOT EXISTS (
        SELECT 1 FROM counts AS longer
        WHERE longer.lang = c.lang AND longer.f = c.f AND longer.phrase <> c.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM cuts
QUALIFY rank <= 2000
