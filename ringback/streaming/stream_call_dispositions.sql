-- The newest pair of a recent call and a sale per cleaned phone.
SELECT
    regexp_replace(coalesce(main_contact, ''), '\P{Nd}', '', 'g') AS phone,
    call_id, call_updated_at AS updated_at, name, sale_id, survey_id, recent_disposition
FROM {{call_history_with_sales}}
QUALIFY row_number() OVER (
    PARTITION BY phone ORDER BY call_updated_at DESC NULLS LAST, call_id DESC, sale_id DESC
) = 1
