WITH chosen AS (
  SELECT * FROM delivery_feed
  WHERE file_name = (SELECT min(file_name) FROM delivery_feed WHERE contains(file_name, '_20240628'))
)
SELECT l.dt, l.ledger_rows, f.feed_rows
FROM (SELECT dt, count(*) AS ledger_rows FROM ledger WHERE dt IS NOT NULL GROUP BY dt) AS l
JOIN (SELECT dt, count(*) AS feed_rows FROM chosen WHERE dt IS NOT NULL GROUP BY dt) AS f ON l.dt = f.dt
