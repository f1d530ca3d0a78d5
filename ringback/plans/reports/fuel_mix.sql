-- One row per verified phone, counted by country and fuel.
WITH households AS (
    SELECT
        standard_country,
        upper(regexp_replace(primary_fuel, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS fuel
    FROM {{master_call_sheet}}
    LEFT JOIN {{country_names}} ON raw_country = country
    WHERE call_status = 'FULLY VERIFIED' AND phone <> '' AND fuel NOT IN ('', 'BLANK', 'NAN', '[]')
    QUALIFY row_number() OVER (
        PARTITION BY phone ORDER BY call_max_date DESC NULLS LAST, fuel, standard_country NULLS LAST
    ) = 1
)
SELECT
    standard_country AS country,
    fuel,
    count(*) AS households,
    count(*) / sum(count(*)) OVER (PARTITION BY standard_country) AS share
FROM households
GROUP BY standard_country, fuel
