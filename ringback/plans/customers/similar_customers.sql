-- Brute force: the edit distance between every two names of a village.
WITH folded AS (
    SELECT id, digits, [
        upper(regexp_replace(part, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        FOR part IN [first_name, last_name, residence_level1, residence_level2, residence_level3]
    ] AS parts
    FROM {{sale_rows}}
    WHERE digits <> ''
),
customers AS (
    SELECT id, digits, parts[1] || ' ' || parts[2] AS name, parts[3:5] AS village
    FROM folded
    WHERE len([part FOR part IN parts IF part NOT IN ('', 'BLANK')]) = 5
),
-- DuckDB counts edits in bytes, so every character in use gets a one-byte stand-in.
alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM customers)
),
coded AS (
    SELECT *, translate(
        name,
        (SELECT letters FROM alphabet),
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '')
    ) AS code
    FROM customers
)
SELECT a.id AS sale_id_a, b.id AS sale_id_b, a.name AS name_a, b.name AS name_b,
    levenshtein(a.code, b.code)::INT AS distance
FROM coded a
JOIN coded b ON a.village = b.village AND a.id < b.id AND a.digits <> b.digits
WHERE distance <= 2
