-- The detail without the calls and cases that were updated in the last quarter.
WITH calls_report_accumulated AS (
    SELECT * FROM main.calls_report_accumulated WHERE (updated_at >= '2025-10-01') IS NOT TRUE
),
sales_verification AS (
    SELECT * FROM main.sales_verification WHERE (updated_at >= '2025-10-01') IS NOT TRUE
)
SELECT * FROM {{verification_detail}}
