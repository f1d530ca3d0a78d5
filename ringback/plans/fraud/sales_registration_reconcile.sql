-- The full outer join of sales and registrations, with three comparisons.
WITH compared AS (
    SELECT
        s.id AS sale_id,
        r.id AS registration_id,
        s.survey_id,
        nullif(s.digits, '') = nullif(r.digits, '') AS phone_agrees,
        nullif(s.serial, '') = nullif(r.serial, '') AS serial_agrees,
        [
            nullif(upper(regexp_replace(nullif(name, 'blank'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
            FOR name IN [s.team_leader, r.team_leader]
        ] AS leaders,
        leaders[1] = leaders[2] AS leader_agrees
    FROM {{sale_rows}} s
    FULL JOIN {{registration_rows}} r ON r.id = s.survey_id
)
SELECT
    sale_id,
    registration_id,
    CASE
        WHEN sale_id IS NULL THEN 'registration_only'
        WHEN survey_id IS NULL THEN 'no_reference'
        WHEN registration_id IS NULL THEN 'unknown_registration'
        WHEN NOT (phone_agrees AND serial_agrees AND leader_agrees) THEN 'differs'
        ELSE 'agrees'
    END AS outcome,
    phone_agrees,
    serial_agrees,
    leader_agrees
FROM compared
