-- The names in the call log, split at their first space, cleaned and joined again.
WITH parts AS (
    SELECT
        name AS raw_name,
        count(*) AS row_count,
        regexp_extract(name, '^[^ ]*') AS head,
        if(contains(name, ' '), substr(name, strpos(name, ' ') + 1), NULL) AS rest
    FROM calls_report_accumulated
    GROUP BY name
),
names AS (
    SELECT raw_name, row_count,
        regexp_replace(nullif(head, 'blank'), '^\[''(.*)''\]$', '\1') AS first_name,
        regexp_replace(nullif(rest, 'blank'), '^\[''(.*)''\]$', '\1') AS last_name
    FROM parts
)
SELECT *, concat_ws(
    ' ',
    nullif(regexp_replace(first_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''),
    nullif(regexp_replace(last_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
) AS name
FROM names
