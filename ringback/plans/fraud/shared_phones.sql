-- The phones with sales to three or more names.
WITH named AS (
    SELECT
        digits AS phone,
        activator_id,
        trim(regexp_replace(upper(concat(first_name, ' ', last_name)), '[\s\pZ]+', ' ', 'g'))
            AS name,
        count(activator_id) OVER (PARTITION BY digits, activator_id) AS seller_sales
    FROM {{sale_rows}}
    WHERE digits <> ''
)
SELECT
    phone,
    count(*) AS sale_count,
    count(DISTINCT nullif(name, '')) AS name_count,
    first(activator_id ORDER BY seller_sales DESC, activator_id) AS top_activator_id,
    nullif(max(seller_sales), 0) / count(*) AS top_activator_share
FROM named
GROUP BY phone
HAVING name_count >= 3
