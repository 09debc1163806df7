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
)
SELECT dt, project_id, slot_id, impressions, clicks, from_feed, line_no FROM padded
