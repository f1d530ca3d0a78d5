-- The master call sheet rolled up by country and month of sale.
WITH sheet AS (
    SELECT m.* REPLACE (standard_country AS country),
        date_trunc('month', start_date)::DATE AS sale_month
    FROM {{master_call_sheet}} m
    LEFT JOIN {{country_names}} ON raw_country = m.country
)
SELECT
    CASE grouping(country, sale_month)
        WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' ELSE 'total'
    END AS grain,
    country,
    sale_month,
    count(*) AS row_count,
    count(DISTINCT nullif(phone, '')) AS phones,
    count(*) FILTER (call_status = 'FULLY VERIFIED') AS verified_rows,
    count(*) FILTER (sn_match AND valid_sn_cc) AS confirmed_rows,
    verified_rows / nullif(row_count, 0) AS verified_rate,
    confirmed_rows / nullif(row_count, 0) AS confirmed_rate
FROM sheet
GROUP BY ROLLUP (country, sale_month)
