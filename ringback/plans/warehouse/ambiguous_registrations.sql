-- The raw phones with more than one registration.
SELECT
    main_contact,
    count(*) AS registration_count,
    count(DISTINCT nullif(serial, '')) AS serial_count,
    max(id) AS survey_id,
    arg_max_null(sn_mod, id) AS sn_mod
FROM {{registration_rows}}
WHERE regexp_full_match(main_contact, '\p{Nd}*')
GROUP BY main_contact
HAVING count(*) > 1
