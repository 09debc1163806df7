WITH land AS (
  SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions,
         CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks,
         impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks
  FROM ledger
),
restated AS (
  SELECT b.dt,
         b.stat_dt,
         b.project_id,
         b.slot_id,
         b.media_type,
         b.resource_class,
         CASE WHEN b.project_id >= 1000 THEN CAST(0 AS DECIMAL(18,2)) ELSE b.planned_cost END AS planned_cost,
         CASE WHEN b.project_id >= 1000 THEN CAST(0 AS DECIMAL(18,2)) ELSE b.actual_cost END AS actual_cost,
         CASE WHEN b.project_id >= 1000 THEN 0.0 ELSE b.est_impressions END AS est_impressions,
         CASE WHEN b.project_id >= 1000 THEN 0.0 ELSE b.est_clicks END AS est_clicks,
         b.impressions,
         b.clicks,
         b.agency_impressions,
         b.agency_clicks,
         b.media_impressions,
         b.media_clicks
  FROM land AS b
)
SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost, est_impressions, est_clicks, impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks FROM restated
