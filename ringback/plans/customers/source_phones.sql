-- The raw and cleaned phone of every row of the five customer sources that has one.
SELECT *, regexp_replace(coalesce(raw_phone, ''), '\P{Nd}', '', 'g') AS phone
FROM (
    SELECT 'calls_report_accumulated' AS origin, phone AS raw_phone FROM calls_report_accumulated
    UNION ALL SELECT 'sales_verification', main_contact FROM sales_verification
    UNION ALL SELECT 'contacts', phone FROM contacts
    UNION ALL SELECT 'registrations_surveys', main_contact FROM registrations_surveys
    UNION ALL SELECT 'call_sheet_archive', phone FROM call_sheet_archive
)
WHERE phone <> ''
