-- The fully rebuilt detail, set against the earlier one.
WITH versions AS (
    SELECT is_new, phone, id, updated_at, source_callsheet, survey_id, first_name, last_name,
        country, sn_mod, team_leader, recent_disposition, checklist_serial_number_updated_to
    FROM (
        SELECT *, true AS is_new FROM {{verification_detail}}
        UNION ALL SELECT *, false FROM {{earlier_detail}}
    )
),
distinct_rows AS (
    SELECT * EXCLUDE (is_new), bool_or(is_new) AS is_current, count(*) AS copies
    FROM versions
    GROUP BY ALL
)
SELECT
    * EXCLUDE (is_current, copies),
    CASE
        WHEN copies = 2 THEN 'unchanged'
        WHEN count(*) OVER (PARTITION BY phone) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM distinct_rows
QUALIFY is_current
