-- Distinct contacts at each stage of each question.
WITH responses AS (
    SELECT r.contact_id, q.id AS question_id, q.survey_id, r.answer,
        max(q.id) OVER (PARTITION BY r.contact_id, q.survey_id) AS furthest
    FROM survey_responses r
    JOIN survey_questions q ON q.id = r.survey_question_id
    WHERE r.contact_id IN (SELECT id FROM contacts)
)
SELECT
    q.id AS question_id,
    q.survey_id,
    s.title,
    count(DISTINCT contact_id) AS started,
    count(DISTINCT contact_id) FILTER (r.question_id = q.id) AS reached,
    count(DISTINCT contact_id) FILTER (
        r.question_id = q.id AND answer NOT IN ('', 'blank', '[]', '[''blank'']')
    ) AS answered,
    count(DISTINCT contact_id) FILTER (furthest = q.id) AS stopped_here,
    answered / nullif(started, 0) AS answer_rate
FROM survey_questions q
JOIN surveys s ON s.id = q.survey_id
LEFT JOIN responses r ON r.survey_id = q.survey_id
GROUP BY q.id, q.survey_id, s.title
