WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, is_item, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS content
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), found AS (
    SELECT doc.id, len(list_distinct(flatten(list(range(doc.start, doc.start + doc.n))))) AS n_hit,
           list_sort(list_distinct(list(item.id::VARCHAR))) AS items
    FROM windows doc JOIN windows item USING (content)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
