-- The state of each sheet in the archive.
WITH archive AS (SELECT * EXCLUDE (remarks) FROM call_sheet_archive),
date_texts AS (SELECT call_max_date AS raw_text FROM archive)
SELECT
    source_callsheet,
    count(*) AS row_count,
    count(DISTINCT archive) AS distinct_rows,
    count(*) FILTER (regexp_matches(phone, '\p{Nd}') IS NOT TRUE) AS no_phone_rows,
    count(*) FILTER (parsed IS NULL) AS undated_rows,
    min(parsed)::DATE AS first_call_date,
    max(parsed)::DATE AS last_call_date
FROM archive
LEFT JOIN {{parsed_dates}} ON raw_text = call_max_date
GROUP BY source_callsheet
