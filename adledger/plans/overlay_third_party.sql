WITH land AS (
  SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions,
         CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks,
         impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks
  FROM ledger
),
totals AS (
  SELECT dt, project_id, slot_id,
         CAST(nullif(sum(agency_impressions), 0) AS BIGINT) AS agency_impressions,
         CAST(nullif(sum(agency_clicks), 0) AS BIGINT) AS agency_clicks,
         CAST(nullif(sum(media_impressions), 0) AS BIGINT) AS media_impressions,
         CAST(nullif(sum(media_clicks), 0) AS BIGINT) AS media_clicks,
         count(*) AS readings
  FROM third_party_counts
  WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
  GROUP BY dt, project_id, slot_id
),
restated AS (
  SELECT b.dt,
         b.stat_dt,
         b.project_id,
         b.slot_id,
         b.media_type,
         b.resource_class,
         b.planned_cost,
         b.actual_cost,
         b.est_impressions,
         b.est_clicks,
         b.impressions,
         b.clicks,
         coalesce(t.agency_impressions, b.agency_impressions) AS agency_impressions,
         coalesce(t.agency_clicks, b.agency_clicks) AS agency_clicks,
         coalesce(t.media_impressions, b.media_impressions) AS media_impressions,
         coalesce(t.media_clicks, b.media_clicks) AS media_clicks
  FROM land AS b
  LEFT JOIN totals AS t ON b.dt = t.dt AND b.project_id = t.project_id AND b.slot_id = t.slot_id
)
SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost, est_impressions, est_clicks, impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks FROM restated
