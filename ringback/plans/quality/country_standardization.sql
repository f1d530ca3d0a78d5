-- The cases under each country spelling.
SELECT s.country AS raw_country, n.standard_country AS country, count(*) AS sale_count
FROM sales_verification s
LEFT JOIN {{country_names}} n ON n.raw_country = s.country
GROUP BY s.country, n.standard_country
