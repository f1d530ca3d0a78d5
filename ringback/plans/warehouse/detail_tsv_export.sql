-- The detail in export order. The text \N cannot be told from null in the files.
SELECT
    row_number() OVER (ORDER BY d.updated_at DESC NULLS LAST, d.phone) AS record_no,
    nullif(COLUMNS(*), '\N')
FROM (
    SELECT phone, id, updated_at, first_name, last_name, survey_id, sn_mod, notes,
        checklist_customer_name_updated_to, source_callsheet
    FROM {{verification_detail}}
) d
