WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), tests AS (
    SELECT DISTINCT item_id, least(len(words), 13) AS size, array_to_string(words[start:start + 12], ' ') AS passage
    FROM split, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS starts(start)
    WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, size,
           unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split, (SELECT DISTINCT size FROM tests)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS position FROM windows JOIN tests USING (size, passage)
), sizes AS (
    SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL
)
SELECT doc_id, n_words,
       count(DISTINCT position) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
