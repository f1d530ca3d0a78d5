-- The sales of each phone other than the one behind its winner.
SELECT
    s.id AS sale_id,
    digits AS phone,
    w.sale_id AS shown_sale_id,
    nullif(s.serial, '') = nullif(w.serial, '') AS same_serial
FROM {{sale_rows}} s
JOIN {{winning_records}} w USING (digits)
WHERE s.id <> w.sale_id
