-- Counts over the cells of all text columns, one table after the other.
WITH cells AS (
    SELECT 'calls_report_accumulated' AS table_name, column_name, cell
    FROM calls_report_accumulated UNPIVOT INCLUDE NULLS (cell FOR column_name IN (name, phone))
    UNION ALL
    SELECT 'sales_verification', column_name, cell
    FROM sales_verification UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (
        id, updated_at, survey_id, call_attempts, last_call_time, submission_time,
        processing_date, created_at, is_verified, biomass_prospect_delivery_date
    ))))
    UNION ALL
    SELECT 'contacts', column_name, cell
    FROM contacts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (first_name, last_name, phone))
    UNION ALL
    SELECT 'survey_responses', 'answer', answer FROM survey_responses
    UNION ALL
    SELECT 'registrations_surveys', column_name, cell
    FROM registrations_surveys
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (main_contact, sn_mod, team_leader))
    UNION ALL
    SELECT 'call_sheet_archive', column_name, cell
    FROM call_sheet_archive UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[\s\pZ]*')) AS empty_count,
    count(*) FILTER (cell IN ('blank', '<NA>', 'nan', 'None', '\N')) AS marker_count,
    count(*) FILTER (cell LIKE '[''%'']') AS list_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length
FROM cells
GROUP BY ALL
