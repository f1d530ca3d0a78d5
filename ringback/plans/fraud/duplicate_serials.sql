-- The serials with sales under several phones.
SELECT
    serial,
    count(*) AS sale_count,
    count(DISTINCT nullif(digits, '')) AS phone_count,
    count(DISTINCT activator_id) AS activator_count,
    count(*) FILTER (is_verified) AS verified_count,
    first(id ORDER BY created_at NULLS LAST, id) AS first_sale_id
FROM {{sale_rows}}
WHERE length(serial) >= 5
GROUP BY serial
HAVING phone_count >= 2
