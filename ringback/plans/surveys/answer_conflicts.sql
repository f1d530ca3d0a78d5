-- The combinations of phone and question with more than one response.
SELECT
    raw_phone,
    question,
    count(*) AS response_count,
    count(DISTINCT contact_id) AS contact_count,
    count(DISTINCT answer) + max((answer IS NULL)::INT) AS distinct_answers,
    arg_min_null(answer, response_id) AS first_answer,
    arg_max_null(answer, response_id) AS last_answer
FROM {{survey_answer_rows}}
GROUP BY raw_phone, question
HAVING count(*) > 1
