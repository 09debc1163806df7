WITH chosen AS (
  SELECT * FROM delivery_feed
  WHERE file_name = (SELECT min(file_name) FROM delivery_feed WHERE contains(file_name, '_20240628'))
),
booked AS (
  SELECT CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END AS d, project_id, slot_id FROM schedule_current
), expected AS (
  SELECT d AS dt, project_id, slot_id FROM booked
  UNION ALL
  SELECT d + 1 AS dt, project_id, slot_id FROM booked
), missing AS (
  SELECT dt, project_id, slot_id FROM expected
  WHERE dt >= DATE '2018-01-01' AND dt < DATE '2024-06-28'
  EXCEPT
  SELECT dt, project_id, slot_id FROM ledger WHERE dt >= DATE '2018-01-01'
),
padded_all AS (
  SELECT dt, project_id, slot_id, impressions, clicks, line_no, 0 AS rnk FROM chosen
  UNION ALL
  SELECT dt, project_id, slot_id, NULL, NULL, NULL, 1 FROM missing
), padded AS (
  SELECT dt,
         coalesce(project_id, 0) AS project_id,
         coalesce(slot_id, 0) AS slot_id,
         coalesce(impressions, 0) AS impressions,
         coalesce(clicks, 0) AS clicks,
         rnk = 0 AS from_feed,
         line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY dt, project_id, slot_id ORDER BY rnk, line_no) AS rn
        FROM padded_all) AS ranked
  WHERE rn = 1
),
landed AS (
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
),
by_pair AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, slot_id ORDER BY src, line_no) AS rn,
              count(*) OVER (PARTITION BY project_id, slot_id) AS bookings
    FROM landed) AS ranked
  WHERE rn = 1
),
enriched AS (
  SELECT p.dt, p.project_id, p.slot_id, p.impressions, p.clicks, p.from_feed, p.line_no,
         coalesce(e.slot_name, f.slot_name) AS slot_name,
         coalesce(e.media_type, f.media_type) AS media_type,
         coalesce(e.device_type, f.device_type) AS device_type,
         coalesce(e.resource_class, CASE WHEN f.src IS NOT NULL THEN '余量' END) AS resource_class,
         coalesce(e.planned_cost, CASE WHEN f.src IS NOT NULL THEN CAST(0 AS DECIMAL(18,2)) END) AS planned_cost,
         coalesce(e.actual_cost, CASE WHEN f.src IS NOT NULL THEN CAST(0 AS DECIMAL(18,2)) END) AS actual_cost,
         CASE WHEN coalesce(e.resource_class, CASE WHEN f.src IS NOT NULL THEN '余量' END) = '余量' THEN 0.0
              ELSE coalesce(e.est_impressions, f.est_impressions) END AS est_impressions,
         CASE WHEN coalesce(e.resource_class, CASE WHEN f.src IS NOT NULL THEN '余量' END) = '余量' THEN 0.0
              ELSE coalesce(e.est_clicks, f.est_clicks) END AS est_clicks,
         CASE WHEN e.src IS NOT NULL THEN 'exact' WHEN f.src IS NOT NULL THEN 'fallback' ELSE 'none' END AS matched
  FROM padded AS p
  LEFT JOIN by_key AS e ON p.dt IS NOT DISTINCT FROM e.dt AND p.project_id IS NOT DISTINCT FROM e.project_id AND p.slot_id IS NOT DISTINCT FROM e.slot_id
  LEFT JOIN by_pair AS f ON p.project_id IS NOT DISTINCT FROM f.project_id AND p.slot_id IS NOT DISTINCT FROM f.slot_id
),
land AS (
  SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions,
         CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks,
         impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks
  FROM ledger
),
shared AS (
  SELECT DISTINCT dt FROM ledger
  WHERE dt IN (SELECT dt FROM chosen WHERE dt IS NOT NULL)
),
increment AS (
  SELECT dt, CAST(NULL AS DATE) AS stat_dt, project_id, slot_id, media_type, resource_class,
         planned_cost, actual_cost, est_impressions, est_clicks, impressions, clicks,
         CAST(0 AS BIGINT) AS agency_impressions, CAST(0 AS BIGINT) AS agency_clicks,
         CAST(0 AS BIGINT) AS media_impressions, CAST(0 AS BIGINT) AS media_clicks
  FROM enriched WHERE matched <> 'none'
),
appended AS (
  SELECT * FROM land AS l WHERE NOT EXISTS (SELECT 1 FROM shared AS s WHERE s.dt = l.dt)
  UNION ALL
  SELECT * FROM increment
)
SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost, est_impressions, est_clicks, impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks FROM appended
