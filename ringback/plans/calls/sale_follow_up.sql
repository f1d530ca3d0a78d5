-- Every sale against the calls to its phone in the 72 hours after it.
SELECT
    s.id AS sale_id,
    count(DISTINCT c.id) AS call_count,
    min(c.created_at) AS first_call_at,
    count(c.id) = 0 AS missed
FROM {{sale_rows}} s
LEFT JOIN {{call_rows}} c
    ON c.digits = nullif(s.digits, '')
    AND c.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 72 HOUR
WHERE s.created_at IS NOT NULL
GROUP BY s.id
