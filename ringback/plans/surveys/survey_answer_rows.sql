-- The responses to the reported questions from recent contacts who have a phone.
SELECT c.phone AS raw_phone, q.question, r.id AS response_id, r.contact_id, r.answer
FROM survey_responses r
JOIN survey_questions q ON q.id = r.survey_question_id
JOIN contacts c ON c.id = r.contact_id
WHERE (q.id BETWEEN 59 AND 77 OR q.id = 92)
    AND q.survey_id IN (8, 9)
    AND q.question IS NOT NULL
    AND c.created_at > TIMESTAMP '2025-01-01'
    AND c.phone IS NOT NULL
