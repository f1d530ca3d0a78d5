-- The first twentieth of each agent's verified sales in order of their hash.
WITH verified AS (
    SELECT *, upper(regexp_replace(coalesce(cx_agent, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS agent
    FROM {{sale_rows}}
    WHERE is_verified
)
SELECT
    id AS sale_id,
    agent,
    count(*) OVER (PARTITION BY agent) AS agent_sales,
    row_number() OVER (PARTITION BY agent ORDER BY sha256('2026-01-01:' || id)) AS draw_no,
    main_contact
FROM verified
QUALIFY draw_no <= ceil(agent_sales / 20)
