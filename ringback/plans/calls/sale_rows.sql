-- The sales, with the digits of their phone and their upper-case base serial.
SELECT
    *,
    regexp_replace(coalesce(main_contact, ''), '\P{Nd}', '', 'g') AS digits,
    upper(regexp_replace(split_part(sn_mod, '-', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS serial
FROM sales_verification
WHERE verification_type = 'SALES_VERIFICATION'
