-- Each sale's recorded attempts against the calls attributed to it.
SELECT
    id AS sale_id,
    cx_agent,
    call_attempts,
    count(call_id) AS logged_calls,
    CASE
        WHEN is_verified AND logged_calls = 0 THEN 'verified_without_call'
        WHEN call_attempts > logged_calls THEN 'overstated'
        WHEN coalesce(call_attempts, 0) < logged_calls THEN 'understated'
    END AS finding
FROM {{sale_rows}}
LEFT JOIN {{call_sale_attribution}} a ON a.sale_id = id
GROUP BY id, cx_agent, call_attempts, is_verified
HAVING finding IS NOT NULL
