-- Breadth first over pairs of neighbouring sales. Each level carries the one before it, so that
-- the search never turns back.
WITH RECURSIVE sales AS {{sale_rows}},
neighbours AS (
    SELECT a.id AS a, b.id AS b FROM sales a JOIN sales b USING (serial) WHERE length(serial) >= 5
    UNION
    SELECT a.id, b.id FROM sales a JOIN sales b USING (digits) WHERE length(digits) >= 9
),
levels(sale_id, hops, denied_sale_id, is_front) AS (
    SELECT id, 0, id, true
    FROM sales
    WHERE upper(regexp_replace(recent_disposition, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        = 'DENIES PURCHASE'
    UNION ALL (
        SELECT b, min(hops) + 1, min(denied_sale_id), true
        FROM levels JOIN neighbours ON a = sale_id
        WHERE is_front AND b NOT IN (SELECT sale_id FROM levels)
        GROUP BY b
        UNION ALL
        SELECT sale_id, hops, denied_sale_id, false FROM levels WHERE is_front
    )
)
SELECT sale_id, hops, denied_sale_id FROM levels WHERE is_front
