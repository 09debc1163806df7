WITH land AS (
  SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions,
         CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks,
         impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks
  FROM ledger
)
SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost, est_impressions, est_clicks, impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks FROM land
