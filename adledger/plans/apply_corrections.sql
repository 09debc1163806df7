WITH land AS (
  SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions,
         CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks,
         impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks
  FROM ledger
),
candidates AS (
  SELECT dt, project_id, slot_id, 0 AS src, line_no, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions, CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks
  FROM cost_adjustments
  UNION ALL
  SELECT CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END, project_id, slot_id, 1, line_no, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END, CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END
  FROM schedule_current
), corrections AS (
  SELECT dt, project_id, slot_id, CAST(src AS INTEGER) AS src, line_no, planned_cost, actual_cost,
         est_impressions, est_clicks
  FROM (SELECT *, row_number() OVER (PARTITION BY dt, project_id, slot_id ORDER BY src, line_no) AS rn
        FROM candidates) AS ranked
  WHERE rn = 1
),
restated AS (
  SELECT b.dt,
         b.stat_dt,
         b.project_id,
         b.slot_id,
         b.media_type,
         b.resource_class,
         CASE WHEN c.planned_cost IS NOT NULL THEN c.planned_cost ELSE b.planned_cost END AS planned_cost,
         CASE WHEN c.planned_cost IS NOT NULL THEN c.actual_cost ELSE b.actual_cost END AS actual_cost,
         CASE WHEN c.planned_cost IS NOT NULL THEN c.est_impressions ELSE b.est_impressions END AS est_impressions,
         CASE WHEN c.planned_cost IS NOT NULL THEN c.est_clicks ELSE b.est_clicks END AS est_clicks,
         b.impressions,
         b.clicks,
         b.agency_impressions,
         b.agency_clicks,
         b.media_impressions,
         b.media_clicks
  FROM land AS b
  LEFT JOIN corrections AS c ON b.dt IS NOT DISTINCT FROM c.dt AND b.project_id IS NOT DISTINCT FROM c.project_id AND b.slot_id IS NOT DISTINCT FROM c.slot_id
)
SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost, est_impressions, est_clicks, impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks FROM restated
