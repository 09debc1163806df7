WITH firsts AS (
  SELECT dt, project_id, slot_id, min(line_no) AS first_line FROM cost_adjustments
  GROUP BY dt, project_id, slot_id
), judged AS (
  SELECT a.line_no, a.dt, a.project_id, a.slot_id,
         CASE WHEN a.line_no > f.first_line THEN 'shadowed'
              WHEN a.planned_cost IS NULL THEN 'no_cost'
              WHEN NOT EXISTS (SELECT 1 FROM ledger AS l WHERE l.dt IS NOT DISTINCT FROM a.dt AND l.project_id IS NOT DISTINCT FROM a.project_id AND l.slot_id IS NOT DISTINCT FROM a.slot_id) THEN 'no_ledger_row'
         END AS reason
  FROM cost_adjustments AS a JOIN firsts AS f ON a.dt IS NOT DISTINCT FROM f.dt AND a.project_id IS NOT DISTINCT FROM f.project_id AND a.slot_id IS NOT DISTINCT FROM f.slot_id
)
SELECT line_no, dt, project_id, slot_id, reason FROM judged WHERE reason IS NOT NULL
