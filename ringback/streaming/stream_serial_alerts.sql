-- The sales whose checklist holds a serial other than the one sold.
WITH raw_sheet AS (
    SELECT sale_id, digits AS phone, survey_id, sn_mod AS sn_mode, update_to AS sn_cc
    FROM {{sale_rows}}
    JOIN {{checklist_items}} ON sale_id = id AND item_name = 'serial_number'
)
SELECT
    sale_id, phone, sn_mode, sn_cc,
    (sn_cc = regexp_replace(split_part(sn_mod, '-', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IS TRUE
        AS matches_registration
FROM {{flagged_serials}}
LEFT JOIN registrations_surveys ON id = survey_id
WHERE sn_cc <> '' AND NOT sn_match
