WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS number,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT number,
           unnest(list_transform(range(1, greatest(len(words) - 3, 1) + 1),
                                 lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT number, count(*) AS size FROM shingles GROUP BY number
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.number AS a, y.number AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.number = a
    JOIN sizes y ON y.number = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
), reached(number, other_id) AS (
    SELECT number, doc_id FROM texts
    UNION
    SELECT b, other_id FROM reached JOIN links ON a = number
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM texts
LEFT JOIN sizes USING (number)
JOIN (SELECT number, min(other_id) AS component_id FROM reached GROUP BY number) USING (number)
