-- The call outcomes as typed and as normalized.
WITH outcomes AS (
    SELECT 'archive' AS source, call_status AS raw_status, call_status AS cell
    FROM call_sheet_archive
    UNION ALL
    SELECT 'sales', recent_disposition,
        regexp_replace(nullif(recent_disposition, 'blank'), '^\[''(.*)''\]$', '\1')
    FROM {{sale_rows}}
),
folded AS (
    SELECT *, upper(regexp_replace(coalesce(cell, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        AS status
    FROM outcomes
)
SELECT source, raw_status, count(*) AS row_count,
    if(status = 'VERIFIED', 'FULLY VERIFIED', status) AS call_status
FROM folded
GROUP BY ALL
