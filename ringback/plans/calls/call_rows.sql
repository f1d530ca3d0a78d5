-- Every row of the call log, with the digits of its phone.
SELECT *, regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g') AS digits
FROM calls_report_accumulated
