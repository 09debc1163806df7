WITH chosen AS (
  SELECT * FROM delivery_feed
  WHERE file_name = (SELECT min(file_name) FROM delivery_feed WHERE contains(file_name, '_20240628'))
),
bounds AS (
  SELECT (SELECT max(dt) FROM ledger) AS ledger_max,
         (SELECT min(dt) FROM chosen) AS feed_min,
         (SELECT count(DISTINCT dt) FROM chosen WHERE dt IN (SELECT dt FROM ledger)) AS shared_dates
)
SELECT ledger_max, feed_min, CAST(feed_min - ledger_max AS INTEGER) AS days,
       CASE WHEN ledger_max IS NULL THEN 'contiguous'
            WHEN feed_min - ledger_max < 1 THEN 'overlap'
            WHEN feed_min - ledger_max = 1 THEN 'contiguous'
            WHEN feed_min - ledger_max > 1 THEN 'gap' END AS status,
       shared_dates
FROM bounds
