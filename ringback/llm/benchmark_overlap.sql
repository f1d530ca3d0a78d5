WITH texts AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS number,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL
          SELECT 'item', item_id, text FROM benchmark)
), places AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts
), windows AS MATERIALIZED (
    SELECT id AS item_id, words[place:place + 12] AS phrase
    FROM places
    WHERE kind = 'item' AND place <= greatest(len(words) - 12, 1)
), runs AS (
    SELECT number, width,
           unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS phrase
    FROM texts, (SELECT DISTINCT len(phrase) AS width FROM windows)
    WHERE kind = 'document'
), hits AS (
    SELECT number, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT number, item_id, unnest(range(place, place + width)) AS word
          FROM runs JOIN windows USING (phrase))
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (number)
WHERE kind = 'document'
