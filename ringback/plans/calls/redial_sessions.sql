-- A phone's dials, cut wherever more than half an hour passes.
WITH dials AS (
    SELECT DISTINCT id, digits AS phone, created_at
    FROM {{call_rows}}
    WHERE digits <> '' AND created_at IS NOT NULL
),
gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY phone ORDER BY created_at) AS gap
    FROM dials
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY phone ORDER BY created_at) AS session_no
    FROM gaps
)
SELECT phone, min(created_at) AS first_call_at, max(created_at) AS last_call_at,
    count(*) AS dial_count
FROM numbered
GROUP BY phone, session_no
