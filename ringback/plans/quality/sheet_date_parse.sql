-- The date texts of three columns with their rows, format and time.
WITH date_texts AS (
    SELECT 'start' AS column_name, "start" AS raw_text FROM sales_verification
    UNION ALL SELECT 'start_date', start_date FROM call_sheet_archive
    UNION ALL SELECT 'call_max_date', call_max_date FROM call_sheet_archive
)
SELECT column_name, t.raw_text, count(*) AS row_count, format_name, parsed,
    parsed::DATE AS parsed_date
FROM date_texts t
JOIN {{parsed_dates}} p ON p.raw_text IS NOT DISTINCT FROM t.raw_text
GROUP BY ALL
