-- The four required items of every case side by side, and its number of filled checklist cells.
SELECT
    s.id AS sale_id,
    max(verified) FILTER (item_name = 'serial_number') AS checklist_serial_number_verified_status,
    max(update_to) FILTER (item_name = 'serial_number') AS checklist_serial_number_updated_to,
    max(verified) FILTER (item_name = 'phone') AS checklist_phone_verified_status,
    max(update_to) FILTER (item_name = 'phone') AS checklist_phone_updated_to,
    max(verified) FILTER (item_name = 'customer_name') AS checklist_customer_name_verified_status,
    max(update_to) FILTER (item_name = 'customer_name') AS checklist_customer_name_updated_to,
    max(verified) FILTER (item_name = 'alternative_phone_number')
        AS checklist_alternative_phone_number_verified_status,
    max(update_to) FILTER (item_name = 'alternative_phone_number')
        AS checklist_alternative_phone_number_updated_to,
    (count(verified) + count(update_to))::INT AS filled_cells
FROM sales_verification s
LEFT JOIN {{checklist_items}} i ON i.sale_id = s.id
GROUP BY s.id
