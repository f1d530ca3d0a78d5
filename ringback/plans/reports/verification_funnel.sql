-- Each stage as a test of existence per sale.
WITH stages AS (
    SELECT
        date_trunc('week', s.created_at)::DATE AS sale_week,
        survey_id IN (SELECT id FROM registrations_surveys) AS has_registration,
        EXISTS (
            SELECT 1 FROM {{call_rows}} c
            WHERE c.digits = nullif(s.digits, '') AND c.created_at >= s.created_at
        ) AS has_call,
        is_verified,
        s.digits IN (
            SELECT regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g')
            FROM contacts WHERE id IN (SELECT contact_id FROM survey_responses)
        ) AS has_response
    FROM {{sale_rows}} s
)
SELECT
    sale_week,
    count(*) AS sold,
    count(*) FILTER (has_registration) AS registered,
    count(*) FILTER (has_registration AND has_call) AS called,
    count(*) FILTER (has_registration AND has_call AND is_verified) AS verified,
    count(*) FILTER (has_registration AND has_call AND is_verified AND has_response) AS surveyed
FROM stages
GROUP BY sale_week
