-- Archive rows with the last registration of their phone.
WITH sheet AS (
    SELECT
        regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g') AS phone,
        source_callsheet,
        coalesce(regexp_replace(split_part(sn_mode, '-', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
            AS own
    FROM call_sheet_archive
),
last_registrations AS (
    SELECT * FROM registrations_surveys
    WHERE main_contact <> ''
    QUALIFY id = max(id) OVER (PARTITION BY main_contact)
)
SELECT
    phone,
    source_callsheet,
    coalesce(nullif(own, ''), sn_mod, '') AS sn_mode,
    own = '' AND coalesce(sn_mod, '') <> '' AS filled,
    id AS survey_id
FROM sheet
LEFT JOIN last_registrations ON main_contact = phone
