-- The sales rolled up by manager, team leader and seller.
WITH sales AS (
    SELECT territory_sales_manager AS manager, l.team_leader, activator_id, is_verified,
        leader_filled
    FROM {{team_leader_backfill}} l
    JOIN sales_verification ON id = sale_id
)
SELECT
    CASE grouping(manager, team_leader, activator_id)
        WHEN 0 THEN 'activator' WHEN 1 THEN 'team' WHEN 3 THEN 'manager' ELSE 'total'
    END AS grain,
    manager,
    team_leader,
    activator_id,
    count(*) AS sale_count,
    count(is_verified) AS decided_count,
    count(*) FILTER (is_verified) AS verified_count,
    count(*) FILTER (leader_filled) AS filled_count,
    verified_count / nullif(decided_count, 0) AS verified_rate
FROM sales
GROUP BY ROLLUP (manager, team_leader, activator_id)
