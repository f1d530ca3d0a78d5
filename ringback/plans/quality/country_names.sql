-- The standard name of every country spelling on cases and in the archive.
WITH spellings AS (
    SELECT country AS raw_country, regexp_replace(country, '^\[''(.*)''\]$', '\1') AS bare
    FROM (
        SELECT country FROM sales_verification
        UNION SELECT country FROM call_sheet_archive
        UNION SELECT unnest([
            'KENYA', 'DRC', 'MOZAMBIQUE', 'MALAWI', 'NIGERIA', 'TANZANIA', 'ZAMBIA', 'MADAGASCAR'
        ])
    )
),
folded AS (
    SELECT *, upper(regexp_replace(bare, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS name FROM spellings
)
SELECT
    raw_country,
    CASE
        WHEN bare IN ('COD', 'Democratic Republic of Congo') THEN 'DRC'
        WHEN bare = 'MDG' THEN 'MADAGASCAR'
        WHEN name IN ('KEN', 'KENYA') THEN 'KENYA'
        WHEN name IN ('MOZ', 'MOZAMBIQUE') THEN 'MOZAMBIQUE'
        WHEN name IN ('MWI', 'MALAWI') THEN 'MALAWI'
        WHEN name IN ('NGA', 'NIGERIA') THEN 'NIGERIA'
        WHEN name IN ('DRC', 'TANZANIA', 'ZAMBIA', 'MADAGASCAR') THEN name
    END AS standard_country
FROM folded
