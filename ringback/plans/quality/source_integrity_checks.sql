-- Every row's verdict under each check, tallied per check.
WITH verdicts AS (
    SELECT 'response_contact' AS check_name, id, contact_id IN (SELECT id FROM contacts) AS passed
    FROM survey_responses
    UNION ALL
    SELECT 'response_question', id, survey_question_id IN (SELECT id FROM survey_questions)
    FROM survey_responses
    UNION ALL
    SELECT 'question_survey', id, survey_id IN (SELECT id FROM surveys) FROM survey_questions
    UNION ALL
    SELECT 'sale_registration', id, survey_id IN (SELECT id FROM registrations_surveys)
    FROM sales_verification
    UNION ALL
    SELECT 'call_phone', id, regexp_matches(phone, '\p{Nd}') FROM calls_report_accumulated
    UNION ALL
    SELECT 'sale_phone', id, regexp_matches(main_contact, '\p{Nd}') FROM sales_verification
    UNION ALL
    SELECT 'contact_phone', id, regexp_matches(phone, '\p{Nd}') FROM contacts
    UNION ALL
    SELECT 'call_time_order', id, (updated_at < created_at) IS NOT TRUE
    FROM calls_report_accumulated
    UNION ALL
    SELECT 'sale_time_order', id, (last_call_time < created_at) IS NOT TRUE FROM sales_verification
),
checks AS (
    SELECT unnest([
        'response_contact', 'response_question', 'question_survey', 'sale_registration',
        'call_phone', 'sale_phone', 'contact_phone', 'call_time_order', 'sale_time_order'
    ]) AS check_name
)
SELECT
    check_name,
    count(id) AS checked_rows,
    count(id) FILTER (passed IS NOT TRUE) AS failed_rows,
    min(id) FILTER (passed IS NOT TRUE) AS lowest_failed_id
FROM checks
LEFT JOIN verdicts USING (check_name)
GROUP BY check_name
