-- The archive and the detail with cleaned serials, phones, statuses and start times.
WITH raw_sheet AS (
    SELECT * EXCLUDE (remarks) FROM call_sheet_archive
    UNION ALL SELECT * EXCLUDE (status) FROM {{detail_sheet_rows}}
),
date_texts AS (SELECT start_date AS raw_text FROM raw_sheet)
SELECT s.* REPLACE (
    regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g') AS phone,
    regexp_replace(
        upper(regexp_replace(coalesce(call_status, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
        '^VERIFIED$',
        'FULLY VERIFIED'
    ) AS call_status,
    parsed AS start_date
)
FROM {{flagged_serials}} s
LEFT JOIN {{parsed_dates}} ON raw_text = s.start_date
