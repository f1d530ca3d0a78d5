-- Each case's metadata as JSON, or null if it is not JSON even after respelling Python's syntax.
WITH unescaped AS (
    SELECT id, metadata, array_to_string([
        CASE piece
            WHEN '\x' THEN '\u00'
            WHEN '\''' THEN printf('\u%04x', ascii(''''))
            WHEN '\"' THEN printf('\u%04x', ascii('"'))
            ELSE piece
        END
        FOR piece IN regexp_extract_all(metadata, '(?s)\\.?|[^\\]+')
    ], '') AS text
    FROM sales_verification
),
respelled AS (
    SELECT id, metadata, array_to_string([
        CASE token[1]
            WHEN '"' THEN token
            WHEN '''' THEN replace(replace(token, '"', '\"'), '''', '"')
            ELSE replace(replace(replace(token, 'True', 'true'), 'False', 'false'), 'None', 'null')
        END
        FOR token IN regexp_extract_all(text, '"[^"]*"?|''[^'']*''?|[^"'']+')
    ], '') AS text
    FROM unescaped
)
SELECT id AS sale_id, metadata, try_cast(text AS JSON) AS document
FROM respelled
