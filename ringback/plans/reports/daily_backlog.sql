-- Every day of a region's calendar against every sale of the region.
WITH sales AS (
    SELECT
        survey_region,
        created_at::DATE AS opened_on,
        if(status = 'closed', greatest(created_at, last_call_time)::DATE, NULL) AS closed_on
    FROM {{sale_rows}}
    WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT
        survey_region,
        unnest(generate_series(min(opened_on), max(greatest(opened_on, closed_on)), INTERVAL 1 DAY))
            ::DATE AS backlog_date
    FROM sales
    GROUP BY survey_region
)
SELECT
    c.survey_region,
    backlog_date,
    count(*) FILTER (opened_on = backlog_date) AS opened,
    count(*) FILTER (closed_on = backlog_date) AS closed,
    count(*) FILTER (opened_on <= backlog_date AND (closed_on <= backlog_date) IS NOT TRUE)
        AS open_at_end
FROM calendar c
JOIN sales s ON s.survey_region IS NOT DISTINCT FROM c.survey_region
GROUP BY c.survey_region, backlog_date
