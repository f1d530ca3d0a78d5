-- Recent calls whose raw phone is on no sale, with the closest kind of match that exists.
WITH sales AS {{sale_rows}},
others AS (
    SELECT id, regexp_replace(coalesce(main_contact, ''), '\P{Nd}', '', 'g') AS digits
    FROM sales_verification
    WHERE verification_type IS DISTINCT FROM 'SALES_VERIFICATION'
),
unmatched AS (
    SELECT id, phone, nullif(regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g'), '') AS digits
    FROM {{current_calls}} c
    WHERE created_at > TIMESTAMP '2025-01-01'
        AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.main_contact = c.phone)
),
hinted AS (
    SELECT
        *,
        (SELECT max(s.id) FROM sales s WHERE s.digits = u.digits) AS same_digits,
        (SELECT max(o.id) FROM others o WHERE o.digits = u.digits) AS other_type,
        (
            SELECT max(s.id) FROM sales s
            WHERE length(s.digits) >= 9 AND right(s.digits, 9) = right(u.digits, 9)
        ) AS same_ending
    FROM unmatched u
)
SELECT
    id AS call_id,
    phone,
    CASE
        WHEN digits IS NULL THEN 'no_phone'
        WHEN same_digits IS NOT NULL THEN 'formatting'
        WHEN other_type IS NOT NULL THEN 'other_type'
        WHEN same_ending IS NOT NULL THEN 'prefix'
        ELSE 'no_sale'
    END AS reason,
    coalesce(same_digits, other_type, same_ending) AS sale_id
FROM hinted
