-- The newest sale or call per phone as text, with its fuel answer and required checklist items.
WITH winners AS (
    SELECT
        * EXCLUDE (updated_at, submission_time, created_at, last_call_time, is_verified),
        replace(strftime(COLUMNS('_(at|time)$'), '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
        CASE is_verified WHEN true THEN 'True' WHEN false THEN 'False' END AS is_verified
    FROM {{winning_records}}
    LEFT JOIN {{country_names}} ON raw_country = country
),
texts AS (
    SELECT regexp_replace(nullif(COLUMNS(*)::VARCHAR, 'blank'), '^\[''(.*)''\]$', '\1')
    FROM winners
),
fuels AS (
    SELECT phone, arg_max_null(answer, raw_phone) AS fuel
    FROM {{survey_answers_wide}}
    WHERE question = 'What fuel do you use most in your household to cook ?'
    GROUP BY phone
)
SELECT
    t.digits AS phone, t.id, updated_at, coalesce(survey_id, '') AS survey_id,
    standard_country AS country, "start", activator_label, activator_id, survey_region,
    survey_channel, t.sn_mod, product_name, first_name, alternative_phone_label, residence_level1,
    residence_level2, residence_level3, preferred_language_to_be_called, submission_time,
    territory_sales_manager, coalesce(t.team_leader, r.team_leader) AS team_leader,
    processing_date, created_at, call_attempts, notes, is_verified, last_name, cx_agent,
    follow_up_agent, preferred_time_to_be_called, preferred_time_to_be_called_cx, status,
    last_call_time, recent_disposition, priority, verification_type,
    biomass_prospect_delivery_date, source_callsheet,
    regexp_replace(nullif(fuel, 'blank'), '^\[''(.*)''\]$', '\1')
        AS what_fuel_do_you_use_most_in_your_household_to_cook_,
    checklist.* EXCLUDE (sale_id, filled_cells)
FROM texts t
JOIN {{checklist_columns}} checklist ON checklist.sale_id = t.sale_id::BIGINT
LEFT JOIN fuels ON fuels.phone = t.digits
LEFT JOIN registrations_surveys r ON r.id = t.survey_id::BIGINT
