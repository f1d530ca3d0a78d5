-- The days on which a phone's status changes; the days between them are counted by position.
WITH days AS (
    SELECT
        phone,
        call_max_date AS valid_from,
        first(call_status ORDER BY call_status <> 'FULLY VERIFIED', call_status) AS call_status
    FROM {{master_call_sheet}}
    WHERE phone <> '' AND call_status <> '' AND call_max_date IS NOT NULL
    GROUP BY phone, call_max_date
),
changes AS (
    SELECT
        *,
        lag(call_status) OVER timeline AS previous_status,
        row_number() OVER timeline AS place,
        count(*) OVER (PARTITION BY phone) + 1 AS past_last
    FROM days
    WINDOW timeline AS (PARTITION BY phone ORDER BY valid_from)
    QUALIFY call_status IS DISTINCT FROM previous_status
)
SELECT phone, valid_from, lead(valid_from) OVER periods AS valid_to, call_status, previous_status,
    coalesce(lead(place) OVER periods, past_last) - place AS days_seen
FROM changes
WINDOW periods AS (PARTITION BY phone ORDER BY valid_from)
