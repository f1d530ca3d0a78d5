-- The first hundred open, unverified phones per country and language.
SELECT
    country,
    preferred_language_to_be_called AS call_language,
    (row_number() OVER queue)::INT AS queue_no,
    phone,
    coalesce(call_attempts::BIGINT, 0) AS attempts
FROM {{verification_detail}}
WHERE phone <> '' AND is_verified IS DISTINCT FROM 'True' AND status IS DISTINCT FROM 'closed'
WINDOW queue AS (
    PARTITION BY country, preferred_language_to_be_called
    ORDER BY lower(priority) IS DISTINCT FROM 'high', coalesce(call_attempts::BIGINT, 0),
        last_call_time NULLS FIRST, phone
)
QUALIFY queue_no <= 100
