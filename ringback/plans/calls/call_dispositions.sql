-- All pairs of a recent call and a sale under its phone, of which the newest per phone is kept.
SELECT
    c.id, c.digits AS main_contact, c.updated_at,
    survey_id, country, "start", activator_label, activator_id, survey_region, survey_channel,
    sn_mod, product_name,
    regexp_extract(c.name, '^[^ ]*') AS first_name,
    alternative_phone_label, residence_level1, residence_level2, residence_level3,
    preferred_language_to_be_called, submission_time, territory_sales_manager, team_leader,
    processing_date, s.created_at, call_attempts, notes, is_verified,
    if(contains(c.name, ' '), substr(c.name, strpos(c.name, ' ') + 1), NULL) AS last_name,
    cx_agent, follow_up_agent, preferred_time_to_be_called, preferred_time_to_be_called_cx, status,
    last_call_time, recent_disposition, priority, verification_type,
    biomass_prospect_delivery_date, metadata,
    'CALL' AS source_callsheet
FROM {{call_rows}} c
JOIN {{sale_rows}} s ON s.main_contact = c.phone
WHERE c.created_at > TIMESTAMP '2025-01-01'
QUALIFY row_number() OVER (
    PARTITION BY c.digits ORDER BY c.updated_at DESC NULLS LAST, c.id DESC, s.id DESC
) = 1
