-- Each distinct version of a call, with its outcome.
SELECT DISTINCT
    id, updated_at, name, digits AS phone, created_at,
    CASE
        WHEN created_at IS NULL THEN 'no_created_at'
        WHEN digits = '' THEN 'no_phone'
        WHEN updated_at < created_at THEN 'time_order'
        ELSE 'accepted'
    END AS outcome
FROM {{call_rows}}
