-- Each sheet's attempt counts, as whole numbers and as published.
WITH spellings AS (
    SELECT source_callsheet, call_attempts AS raw_attempts, count(*) AS row_count,
        try_cast(
            regexp_extract(call_attempts, '^ *([+-]?\d+\.?\d*([eE][+-]?\d+)?) *$', 1) AS DOUBLE
        ) AS number
    FROM call_sheet_archive
    GROUP BY source_callsheet, call_attempts
)
SELECT
    source_callsheet,
    raw_attempts,
    row_count,
    if(number = floor(number) AND abs(number) < 1e15, number, NULL)::BIGINT AS attempts,
    if(raw_attempts NOT IN ('<NA>', 'nan', 'None'), raw_attempts, '0') AS published
FROM spellings
