WITH landed AS (
  SELECT CAST(src AS INTEGER) AS src, line_no,
         CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END AS dt,
         dt_text, project_id, slot_id, slot_name, media_type,
         CASE WHEN starts_with(media_type, '无线端') THEN 'M' WHEN media_type IS NOT NULL THEN 'PC' END AS device_type,
         resource_class, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions,
         CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks,
         note
  FROM (SELECT 0 AS src, * FROM schedule_history
        UNION ALL
        SELECT 1 AS src, * FROM schedule_current) AS sheets
),
days AS (
  SELECT DISTINCT project_id, slot_id, dt FROM landed
  WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
),
islands AS (
  SELECT *, dt - CAST(row_number() OVER (PARTITION BY project_id, slot_id ORDER BY dt) AS INTEGER) AS island
  FROM days
)
SELECT project_id, slot_id, min(dt) AS start_dt, max(dt) AS end_dt, CAST(count(*) AS INTEGER) AS days
FROM islands GROUP BY project_id, slot_id, island
