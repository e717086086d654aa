WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_id, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT item_id, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM split WHERE row_id IS NULL AND len(words) > 0),
        unnest(range(1, len(words) - width + 2)) AS starts(start)
), phrases AS (
    SELECT row_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT row_id, words, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
          FROM split WHERE row_id IS NOT NULL)
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT row_id, item_id, unnest(range(start, start + width)) AS word
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_id)
WHERE row_id IS NOT NULL
