-- The cases whose metadata is no object, or whose checklist is no list of complete items.
SELECT
    sale_id,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.verification') <> 'ARRAY' THEN 'not_a_list'
        WHEN list_bool_or([
            json_type(item, '$.name') IS DISTINCT FROM 'VARCHAR'
                OR json_type(item, '$.verified') IS NULL
                OR json_type(item, '$.update_to') IS NULL
            FOR item IN json_extract(document, '$.verification[*]')
        ]) THEN 'bad_item'
    END AS reason,
    left(metadata, 200) AS excerpt
FROM {{metadata_documents}}
WHERE metadata <> '' AND reason IS NOT NULL
