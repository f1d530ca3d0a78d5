-- Every respondent phone with every answered question, and the latest answer if there is one.
WITH answers AS {{survey_answer_rows}},
cells AS (
    SELECT raw_phone, unnest((SELECT list(DISTINCT question) FROM answers)) AS question
    FROM (SELECT DISTINCT raw_phone FROM answers)
)
SELECT
    raw_phone,
    regexp_replace(raw_phone, '^\+', '') AS phone,
    question,
    arg_max_null(answer, response_id) AS answer
FROM cells
LEFT JOIN answers USING (raw_phone, question)
GROUP BY raw_phone, question
