WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, words, count(*) AS a
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces)
    )
    GROUP BY ALL
    HAVING count(*) >= 10
), scored AS (
    SELECT whole.lang, whole.words, whole.a, head.a AS l, tail.a AS r,
           (1000000::HUGEINT * whole.a * whole.a // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, a, unnest([words[:2], words[2:]]) AS words FROM frequent WHERE len(words) = 3
), uncovered AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored
    ANTI JOIN inside ON inside.lang = scored.lang AND inside.words = scored.words AND 100 * inside.a >= 50 * scored.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM uncovered JOIN totals USING (lang)
QUALIFY rank <= 2000
