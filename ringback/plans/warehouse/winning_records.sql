-- All sales and all pairs of a recent call and a sale, of which the newest per phone is kept.
WITH sales AS {{sale_rows}},
candidates AS (
    SELECT *, id AS sale_id, 'SALE' AS source_callsheet FROM sales
    UNION ALL
    SELECT
        s.* REPLACE (
            c.id AS id,
            c.updated_at AS updated_at,
            regexp_extract(c.name, '^[^ ]*') AS first_name,
            if(contains(c.name, ' '), substr(c.name, strpos(c.name, ' ') + 1), NULL) AS last_name
        ),
        s.id,
        'CALL'
    FROM calls_report_accumulated c
    JOIN sales s ON s.main_contact = c.phone
    WHERE c.created_at > TIMESTAMP '2025-01-01'
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY digits ORDER BY updated_at DESC NULLS LAST, source_callsheet, id DESC, sale_id DESC
) = 1
