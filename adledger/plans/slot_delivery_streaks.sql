WITH days AS (
  SELECT project_id, slot_id, dt, max(impressions) AS day_impressions FROM ledger
  WHERE project_id IS NOT NULL AND slot_id IS NOT NULL AND dt >= DATE '2018-01-01' AND impressions > 0
  GROUP BY project_id, slot_id, dt
), islands AS (
  SELECT *, dt - CAST(row_number() OVER (PARTITION BY project_id, slot_id ORDER BY dt) AS INTEGER) AS island
  FROM days
)
SELECT project_id, slot_id, min(dt) AS start_dt, max(dt) AS end_dt, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(day_impressions) AS BIGINT) AS impressions
FROM islands GROUP BY project_id, slot_id, island
