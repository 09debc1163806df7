WITH booked AS (
  SELECT DISTINCT slot_id, dt FROM (SELECT slot_id, CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END AS dt FROM schedule_current) AS t
  WHERE slot_id IS NOT NULL AND dt >= DATE '2018-01-01' AND dt < DATE '2024-06-28'
), delivered AS (
  SELECT DISTINCT slot_id, dt FROM ledger WHERE impressions > 0
)
SELECT b.slot_id, count(*) AS booked_days, count(d.slot_id) AS delivered_days,
       count(d.slot_id) / count(*) AS fill_rate
FROM booked AS b LEFT JOIN delivered AS d ON b.slot_id = d.slot_id AND b.dt = d.dt
GROUP BY b.slot_id
