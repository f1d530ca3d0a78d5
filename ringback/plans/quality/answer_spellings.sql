-- The answers as saved and as cleaned.
SELECT r.answer AS raw_answer, count(*) AS row_count,
    regexp_replace(nullif(r.answer, 'blank'), '^\[''(.*)''\]$', '\1') AS answer
FROM survey_responses r
GROUP BY r.answer
