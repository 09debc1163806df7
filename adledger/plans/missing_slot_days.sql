WITH booked AS (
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
)
SELECT dt, project_id, slot_id FROM missing
