-- The detail in the columns of the archive, and the status of each case.
SELECT
    concat_ws(
        ' ',
        nullif(regexp_replace(first_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''),
        nullif(regexp_replace(last_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
    ) AS name,
    phone,
    sn_mod AS sn_mode,
    recent_disposition AS call_status,
    checklist_serial_number_updated_to AS sn_cc,
    checklist_phone_updated_to AS cc_phone,
    checklist_customer_name_updated_to AS cc_name,
    checklist_alternative_phone_number_updated_to AS cc_alternative_phone,
    last_call_time AS call_max_date,
    "start" AS start_date,
    cx_agent AS call_agent,
    call_attempts,
    what_fuel_do_you_use_most_in_your_household_to_cook_ AS primary_fuel,
    country,
    source_callsheet,
    status
FROM {{verification_detail}}
