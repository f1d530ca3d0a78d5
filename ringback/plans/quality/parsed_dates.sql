-- The format and time of each raw_text in date_texts, which the enclosing statement defines.
WITH parts AS (
    SELECT DISTINCT
        raw_text,
        regexp_extract(
            trim(raw_text, ' '),
            '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)'
                || '(?:Z|[+-]\d\d:\d\d)?)?$',
            ['day', 'clock']
        ) AS dashed,
        regexp_extract(
            trim(raw_text, ' '),
            '^(\d\d?)/(\d\d?)/(\d{4})(?: ((?:[01]?\d|2[0-3]):\d\d(?::\d\d)?))?$',
            ['a', 'b', 'year', 'clock']
        ) AS s
    FROM date_texts
),
readings AS (
    SELECT raw_text, [
        if(year(try_cast(trim(text) AS TIMESTAMP)) > 0, try_cast(trim(text) AS TIMESTAMP), NULL)
        FOR text IN [
            dashed.day || ' ' || dashed.clock,
            printf('%s-%s-%s %s', s.year, s.a, s.b, s.clock),
            printf('%s-%s-%s %s', s.year, s.b, s.a, s.clock)
        ]
    ] AS times
    FROM parts
)
SELECT
    raw_text,
    CASE
        WHEN times[1] IS NOT NULL THEN 'iso'
        WHEN times[2] IS NOT NULL THEN 'month_first'
        WHEN times[3] IS NOT NULL THEN 'day_first'
        ELSE 'unreadable'
    END AS format_name,
    coalesce(times[1], times[2], times[3]) AS parsed
FROM readings
