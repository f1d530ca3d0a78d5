-- Failed and corrected items over the cube of product and channel.
SELECT
    item_name,
    ['both', 'product', 'channel', 'item'][grouping(product_name, survey_channel) + 1] AS grain,
    product_name,
    survey_channel,
    count(*) AS item_count,
    count(*) FILTER (verified = 'False') AS failed_count,
    count(update_to) AS corrected_count,
    failed_count / item_count AS failure_rate
FROM {{checklist_items}} i
JOIN {{sale_rows}} s ON s.id = i.sale_id
GROUP BY item_name, CUBE (product_name, survey_channel)
