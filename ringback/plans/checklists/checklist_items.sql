-- The last item of each name in every checklist whose items are all complete.
WITH lists AS (
    SELECT sale_id, json_extract(document, '$.verification[*]') AS items
    FROM {{metadata_documents}}
),
items AS (
    SELECT sale_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_index
    FROM lists
),
complete AS (
    SELECT *, json_extract_string(item, '$.name') AS item_name
    FROM items
    QUALIFY bool_and(
        json_type(item, '$.name') IS NOT DISTINCT FROM 'VARCHAR'
        AND json_type(item, '$.verified') IS NOT NULL
        AND json_type(item, '$.update_to') IS NOT NULL
    ) OVER (PARTITION BY sale_id)
),
spelled AS (
    SELECT *, [
        CASE json_type(field)
            WHEN 'BOOLEAN' THEN if(field::BOOLEAN, 'True', 'False')
            WHEN 'ARRAY' THEN concat(
                '[', array_to_string(['''' || text || '''' FOR text IN field::VARCHAR[]], ', '), ']'
            )
            ELSE json_extract_string(field, '$')
        END
        FOR field IN [json_extract(item, '$.verified'), json_extract(item, '$.update_to')]
    ] AS texts
    FROM complete
)
SELECT
    sale_id,
    item_name,
    item_index::INT AS item_index,
    regexp_replace(nullif(texts[1], 'blank'), '^\[''(.*)''\]$', '\1') AS verified,
    CASE WHEN json_extract(item, '$.update_to')::VARCHAR NOT IN ('""', '0', 'false', '[]', '{}')
        THEN regexp_replace(nullif(texts[2], 'blank'), '^\[''(.*)''\]$', '\1')
    END AS update_to
FROM spelled
QUALIFY row_number() OVER (PARTITION BY sale_id, item_name ORDER BY item_index DESC) = 1
