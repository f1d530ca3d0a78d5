-- Each phone and serial that it read out, against all registrations of that serial.
WITH read_out AS (
    SELECT DISTINCT
        regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g') AS phone,
        unnest(string_split(sn_cc, ' ')) AS serial
    FROM {{serial_check}}
),
counted AS (
    SELECT phone, serial, count(id) AS registration_count, max(id) AS any_id,
        max(id) FILTER (digits = phone AND phone <> '') AS own_id
    FROM read_out
    LEFT JOIN {{registration_rows}} USING (serial)
    WHERE length(serial) >= 5 AND regexp_matches(serial, '\d')
    GROUP BY phone, serial
)
SELECT
    phone,
    serial,
    registration_count,
    CASE
        WHEN registration_count = 0 THEN 'unregistered'
        WHEN own_id IS NULL THEN 'other_customer'
        ELSE 'own'
    END AS outcome,
    coalesce(own_id, any_id) AS survey_id
FROM counted
