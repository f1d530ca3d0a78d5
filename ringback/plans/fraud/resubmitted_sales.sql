-- Runs of forms with one serial and phone, each at most a day after the one before.
WITH gaps AS (
    SELECT id, serial, digits, epoch_us(submission_time) AS sent,
        sent - lag(sent) OVER (PARTITION BY serial, digits ORDER BY sent, id) AS gap
    FROM {{sale_rows}}
    WHERE serial <> '' AND digits <> '' AND submission_time IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (gap > 86400e6) OVER (PARTITION BY serial, digits ORDER BY sent, id)
        AS run
    FROM gaps
)
SELECT
    id AS sale_id,
    first_value(id) OVER in_run AS original_sale_id,
    row_number() OVER in_run - 1 AS repeat_no,
    (sent - first_value(sent) OVER in_run) // 1000000 AS seconds_after_original
FROM runs
WINDOW in_run AS (PARTITION BY serial, digits, run ORDER BY sent, id)
QUALIFY repeat_no > 0
