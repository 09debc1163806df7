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
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src, dt, project_id, slot_id ORDER BY line_no) AS rn
    FROM landed WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL) AS ranked
  WHERE rn = 1
)
SELECT h.dt, h.project_id, h.slot_id,
       h.planned_cost AS history_planned_cost, c.planned_cost AS current_planned_cost,
       h.actual_cost AS history_actual_cost, c.actual_cost AS current_actual_cost
FROM firsts AS h JOIN firsts AS c
  ON h.src = 0 AND c.src = 1 AND h.dt = c.dt AND h.project_id = c.project_id AND h.slot_id = c.slot_id
WHERE h.planned_cost IS DISTINCT FROM c.planned_cost OR h.actual_cost IS DISTINCT FROM c.actual_cost
   OR h.est_impressions IS DISTINCT FROM c.est_impressions OR h.est_clicks IS DISTINCT FROM c.est_clicks
