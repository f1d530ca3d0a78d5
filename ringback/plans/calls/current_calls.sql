-- The latest version of each call.
SELECT *
FROM calls_report_accumulated
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
