-- Rows, calls and phones per clock hour.
SELECT
    date_trunc('hour', created_at) AS hour_start,
    count(*) AS row_count,
    count(DISTINCT id) AS call_count,
    count(DISTINCT nullif(digits, '')) AS phone_count
FROM {{call_rows}}
WHERE created_at IS NOT NULL
GROUP BY hour_start
