-- The fate of every single row, counted. Of the copies of a winning call, only one is shown.
WITH winners AS {{winning_records}},
fates AS (
    SELECT 'calls_report_accumulated' AS table_name, CASE
        WHEN c.created_at IS NULL THEN 'undated'
        WHEN c.created_at <= TIMESTAMP '2025-01-01' THEN 'before_cutoff'
        WHEN (phone IN (SELECT main_contact FROM {{sale_rows}})) IS NOT TRUE THEN 'no_sale'
        WHEN w.id IS NULL OR row_number() OVER (PARTITION BY w.id, w.updated_at) > 1
            THEN 'superseded'
        ELSE 'shown'
    END AS fate, 1 AS weight
    FROM calls_report_accumulated c
    LEFT JOIN winners w
        ON source_callsheet = 'CALL' AND w.id = c.id
        AND w.updated_at IS NOT DISTINCT FROM c.updated_at
    UNION ALL
    SELECT 'sales_verification', CASE
        WHEN verification_type IS DISTINCT FROM 'SALES_VERIFICATION' THEN 'other_type'
        WHEN id IN (SELECT sale_id FROM winners) THEN 'shown'
        ELSE 'superseded'
    END, 1
    FROM sales_verification
    UNION ALL
    SELECT 'calls_report_accumulated',
        unnest(['undated', 'before_cutoff', 'no_sale', 'superseded', 'shown']), 0
    UNION ALL
    SELECT 'sales_verification', unnest(['other_type', 'superseded', 'shown']), 0
)
SELECT table_name, fate, sum(weight)::BIGINT AS row_count FROM fates GROUP BY ALL
