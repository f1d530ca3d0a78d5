-- The rows and spellings of each phone.
SELECT
    phone,
    count(*) FILTER (origin = 'calls_report_accumulated') AS call_rows,
    count(*) FILTER (origin = 'sales_verification') AS sale_rows,
    count(*) FILTER (origin = 'contacts') AS contact_rows,
    count(*) FILTER (origin = 'registrations_surveys') AS registration_rows,
    count(*) FILTER (origin = 'call_sheet_archive') AS archive_rows,
    count(DISTINCT raw_phone) AS spellings,
    first(raw_phone ORDER BY uses DESC, raw_phone) AS usual_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY raw_phone) AS uses FROM {{source_phones}})
GROUP BY phone
