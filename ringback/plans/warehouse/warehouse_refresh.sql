-- Control totals of the two published tables.
WITH published AS (
    SELECT 'detail' AS table_name, source_callsheet, country, phone, survey_id
    FROM {{verification_detail}}
    UNION ALL
    SELECT 'master', source_callsheet, country, phone, survey_id FROM {{published_master}}
)
SELECT
    table_name,
    source_callsheet,
    country,
    count(*) AS row_count,
    count(DISTINCT phone) AS phones,
    count(*) FILTER (survey_id IS NULL) AS null_survey_ids,
    count(*) FILTER (survey_id = '') AS empty_survey_ids
FROM published
GROUP BY ALL
