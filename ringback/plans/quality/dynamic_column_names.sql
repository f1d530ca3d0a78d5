-- The column name of every heading, compared in full and in its first 63 bytes.
WITH headings AS (
    SELECT 'question' AS origin, question AS source_text
    FROM survey_questions WHERE question IS NOT NULL
    UNION
    SELECT 'checklist', 'checklist_' || item_name || unnest(['_verified_status', '_updated_to'])
    FROM {{checklist_items}}
    UNION
    SELECT 'record', column_name FROM (DESCRIBE sales_verification)
),
names AS (
    SELECT
        *,
        regexp_replace(replace(lower(source_text), ' ', '_'), '[^\pL\pN_\s\pZ]', '', 'g') AS name,
        list_max([left(name, n) FOR n IN range(64) IF strlen(left(name, n)) <= 63]) AS cut_name
    FROM headings
)
SELECT
    origin,
    source_text,
    name AS column_name,
    count(*) OVER (PARTITION BY name) > 1 AS collides,
    count(*) OVER (PARTITION BY cut_name) > 1 AS collides_when_cut
FROM names
