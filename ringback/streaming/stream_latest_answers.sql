-- The latest cleaned answer per raw phone and question.
SELECT
    raw_phone,
    question,
    max(a.response_id) AS response_id,
    arg_max_null(regexp_replace(nullif(a.answer, 'blank'), '^\[''(.*)''\]$', '\1'), a.response_id)
        AS answer,
    count(*) AS response_count
FROM {{survey_answer_rows}} a
GROUP BY raw_phone, question
