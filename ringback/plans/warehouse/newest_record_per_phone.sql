-- The winner of each phone.
SELECT digits AS phone, source_callsheet = 'CALL' AS is_call, id, updated_at, sale_id
FROM {{winning_records}}
