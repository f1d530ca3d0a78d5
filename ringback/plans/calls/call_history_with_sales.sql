-- Every recent call row beside every sale under its raw phone.
SELECT
    c.id AS call_id, c.updated_at AS call_updated_at, c.name, s.main_contact, s.id AS sale_id,
    survey_id, country, sn_mod, product_name, cx_agent, recent_disposition
FROM calls_report_accumulated c
JOIN {{sale_rows}} s ON s.main_contact = c.phone
WHERE c.created_at > TIMESTAMP '2025-01-01'
