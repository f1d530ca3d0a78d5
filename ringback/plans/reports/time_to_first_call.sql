-- Each sale's wait, with the percentiles read off the sorted list of its group's waits.
WITH waits AS (
    SELECT
        survey_region,
        date_trunc('month', s.created_at)::DATE AS sale_month,
        (epoch_us(min(c.created_at)) - epoch_us(s.created_at)) // 1000000 AS wait
    FROM {{sale_rows}} s
    LEFT JOIN {{call_rows}} c ON c.digits = nullif(s.digits, '') AND c.created_at >= s.created_at
    WHERE s.created_at IS NOT NULL
    GROUP BY s.id, survey_region, s.created_at
)
SELECT
    survey_region,
    sale_month,
    count(*) AS sale_count,
    count(wait) AS called_count,
    count(*) FILTER (wait <= 172800) AS within_48h,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 50 + 99) // 100] AS median_seconds,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 90 + 99) // 100] AS p90_seconds
FROM waits
GROUP BY survey_region, sale_month
