WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[start:start + 9], ' ')
                   FOR start IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE kind = 'item' AND len(words) > 0
),
document_windows AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[place:place + width - 1], ' ')
                   FOR place IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM item_windows) ON len(words) >= width
    WHERE kind = 'document'
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS place
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE kind = 'document'
