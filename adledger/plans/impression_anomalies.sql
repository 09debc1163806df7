WITH rows_ AS (
  SELECT dt, project_id, slot_id, impressions FROM ledger
  WHERE project_id IS NOT NULL AND slot_id IS NOT NULL AND impressions IS NOT NULL
    AND dt >= DATE '2018-01-01'
), stats AS (
  SELECT project_id, slot_id, avg(impressions) AS mean, stddev_pop(impressions) AS stddev
  FROM rows_ GROUP BY project_id, slot_id HAVING count(*) >= 7
)
SELECT r.dt, r.project_id, r.slot_id, r.impressions, s.mean, s.stddev
FROM rows_ AS r JOIN stats AS s ON r.project_id = s.project_id AND r.slot_id = s.slot_id
WHERE r.impressions > s.mean + 3 * s.stddev
