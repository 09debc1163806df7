WITH candidates AS (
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
)
SELECT dt, project_id, slot_id, src, line_no, planned_cost, actual_cost, est_impressions, est_clicks FROM corrections
