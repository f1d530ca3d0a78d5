-- The recorded name and phones of each sale, overlaid with those noted on the call.
WITH both_versions AS (
    SELECT
        sale_id,
        [nullif(field, '') FOR field IN [
            concat_ws(
                ' ',
                nullif(regexp_replace(first_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''),
                nullif(regexp_replace(last_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
            ),
            digits,
            regexp_replace(alternative_phone_label, '\P{Nd}', '', 'g')
        ]] AS recorded,
        [nullif(field, '') FOR field IN [
            regexp_replace(checklist_customer_name_updated_to, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
            regexp_replace(checklist_phone_updated_to, '\P{Nd}', '', 'g'),
            regexp_replace(checklist_alternative_phone_number_updated_to, '\P{Nd}', '', 'g')
        ]] AS noted
    FROM {{sale_rows}}
    JOIN {{checklist_columns}} ON sale_id = id
)
SELECT
    sale_id,
    coalesce(noted[1], recorded[1]) AS name,
    coalesce(noted[2], recorded[2]) AS phone,
    coalesce(noted[3], recorded[3]) AS alternative_phone,
    len([
        i FOR i IN [1, 2, 3] IF noted[i] IS NOT NULL AND noted[i] IS DISTINCT FROM recorded[i]
    ])::INT AS changed_fields
FROM both_versions
