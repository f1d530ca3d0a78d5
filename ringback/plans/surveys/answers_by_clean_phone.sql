-- The latest answer per sale and question, matching phones on their digits.
SELECT
    s.id AS sale_id,
    a.question,
    s.digits AS phone,
    regexp_replace(nullif(a.answer, 'blank'), '^\[''(.*)''\]$', '\1') AS answer,
    regexp_replace(a.raw_phone, '^\+', '') <> s.digits AS recovered
FROM {{sale_rows}} s
JOIN {{survey_answer_rows}} a
    ON s.digits = regexp_replace(coalesce(a.raw_phone, ''), '\P{Nd}', '', 'g')
WHERE s.digits <> ''
QUALIFY row_number() OVER (PARTITION BY s.id, a.question ORDER BY a.response_id DESC) = 1
