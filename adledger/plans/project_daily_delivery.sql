SELECT project_id, dt, count(*) AS rows,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(planned_cost) AS DECIMAL(28,2)) AS planned_cost,
       CAST(sum(actual_cost) AS DECIMAL(28,2)) AS actual_cost
FROM ledger WHERE project_id IS NOT NULL
GROUP BY project_id, dt
