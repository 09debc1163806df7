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
by_key AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, project_id, slot_id ORDER BY src, line_no) AS rn,
              count(*) OVER (PARTITION BY dt, project_id, slot_id) AS listed
    FROM landed) AS ranked
  WHERE rn = 1
)
SELECT src, line_no, dt, project_id, slot_id, slot_name, media_type, device_type, resource_class,
       planned_cost, actual_cost, est_impressions, est_clicks, listed
FROM by_key
