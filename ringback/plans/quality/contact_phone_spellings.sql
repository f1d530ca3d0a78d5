-- The phones of contacts, without their plus and as digits, against the cleaned phones of sales.
WITH sold AS (
    SELECT regexp_replace(coalesce(main_contact, ''), '\P{Nd}', '', 'g') AS cleaned
    FROM {{sale_rows}}
),
spellings AS (
    SELECT
        phone AS raw_phone,
        count(*) AS row_count,
        regexp_replace(phone, '^\+', '') AS answer_key,
        regexp_replace(phone, '\P{Nd}', '', 'g') AS digits
    FROM contacts
    WHERE phone IS NOT NULL
    GROUP BY phone
)
SELECT *,
    answer_key IN (FROM sold) AS reaches_detail,
    CASE
        WHEN answer_key IN (FROM sold) THEN NULL
        WHEN digits <> '' AND digits IN (FROM sold) THEN 'formatting'
        WHEN length(digits) >= 9 AND right(digits, 9) IN (SELECT right(cleaned, 9) FROM sold)
            THEN 'prefix'
        ELSE 'no_sale'
    END AS reason,
    ends_with(raw_phone, '.0') AS went_through_float
FROM spellings
