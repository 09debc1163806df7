WITH versions AS (
  SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost, est_impressions, est_clicks, impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks, count(*) AS n FROM ledger GROUP BY ALL
)
SELECT dt, project_id, slot_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM versions GROUP BY dt, project_id, slot_id HAVING sum(n) > 1
