WITH days AS (
  SELECT DISTINCT project_id, slot_id, dt FROM ledger
  WHERE project_id IS NOT NULL AND slot_id IS NOT NULL AND dt >= DATE '2018-01-01'
), spans AS (
  SELECT project_id, slot_id, min(dt) AS lo, max(dt) AS hi FROM days GROUP BY project_id, slot_id
), every_day AS (
  SELECT project_id, slot_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS dt
  FROM spans WHERE hi - lo > 1
)
SELECT e.dt, e.project_id, e.slot_id FROM every_day AS e
WHERE NOT EXISTS (SELECT 1 FROM days AS d
                  WHERE d.project_id = e.project_id AND d.slot_id = e.slot_id AND d.dt = e.dt)
