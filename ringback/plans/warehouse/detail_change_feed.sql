-- The cells of both versions of the detail, paired by phone and column.
WITH versions AS (
    SELECT *, true AS is_new FROM {{verification_detail}}
    UNION ALL SELECT *, false FROM {{earlier_detail}}
)
SELECT
    phone,
    column_name,
    max(cell) FILTER (NOT is_new) AS old_value,
    max(cell) FILTER (is_new) AS new_value,
    if(bool_and(is_new), 'added', 'changed') AS change_type
FROM versions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    source_callsheet, survey_id, first_name, last_name, country, sn_mod, team_leader,
    recent_disposition, is_verified, checklist_serial_number_updated_to
))
GROUP BY phone, column_name
HAVING old_value IS DISTINCT FROM new_value
