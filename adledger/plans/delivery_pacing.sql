WITH bookings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, project_id, slot_id ORDER BY line_no) AS rn FROM (
      SELECT CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END AS dt, project_id, slot_id, line_no,
             CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est
      FROM schedule_current) AS typed
    WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL AND dt >= DATE '2018-01-01' AND dt < DATE '2024-06-28') AS ranked
  WHERE rn = 1
), delivered AS (
  SELECT dt, project_id, slot_id, max(impressions) AS imp FROM ledger WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
  GROUP BY dt, project_id, slot_id
)
SELECT b.project_id, count(*) AS booked_keys, coalesce(sum(b.est), 0.0) AS est_impressions,
       CAST(coalesce(sum(d.imp), 0) AS BIGINT) AS delivered_impressions,
       CASE WHEN coalesce(sum(b.est), 0.0) <> 0 THEN coalesce(sum(d.imp), 0) / sum(b.est) END AS pacing
FROM bookings AS b LEFT JOIN delivered AS d
  ON b.dt = d.dt AND b.project_id = d.project_id AND b.slot_id = d.slot_id
GROUP BY b.project_id
