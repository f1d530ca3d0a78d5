-- The recent contacts with a response to a reported question.
SELECT id, first_name, last_name, phone
FROM contacts
WHERE created_at > TIMESTAMP '2025-01-01' AND id IN (
    SELECT contact_id
    FROM survey_responses
    JOIN survey_questions q ON q.id = survey_question_id
    WHERE (q.id BETWEEN 59 AND 77 OR q.id = 92) AND survey_id IN (8, 9) AND question IS NOT NULL
)
