-- Each agent's months, joined to their month before.
WITH months AS (
    SELECT
        upper(regexp_replace(call_agent, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS agent,
        date_trunc('month', call_max_date)::DATE AS call_month,
        count(*) AS row_count,
        count(*) FILTER (call_status = 'FULLY VERIFIED') AS verified_rows,
        count(*) FILTER (valid_sn_cc) AS valid_serial_rows,
        verified_rows / row_count AS verified_rate
    FROM {{master_call_sheet}}
    WHERE agent <> '' AND call_max_date IS NOT NULL
    GROUP BY agent, call_month
)
SELECT
    m.*,
    (rank() OVER (PARTITION BY m.call_month ORDER BY m.verified_rows DESC))::INT AS month_rank,
    m.verified_rate - earlier.verified_rate AS rate_change
FROM months m
LEFT JOIN months earlier
    ON earlier.agent = m.agent AND earlier.call_month + INTERVAL 1 MONTH = m.call_month
