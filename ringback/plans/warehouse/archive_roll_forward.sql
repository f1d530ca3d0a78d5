-- The archive, and the closed cases that it does not hold yet.
WITH archive AS (SELECT * EXCLUDE (remarks) FROM call_sheet_archive)
SELECT * FROM archive
UNION ALL (
    SELECT * EXCLUDE (status) FROM {{detail_sheet_rows}} WHERE status = 'closed'
    EXCEPT SELECT * FROM archive
)
