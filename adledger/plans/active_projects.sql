WITH active AS (
  SELECT DISTINCT project_id FROM project_register
  WHERE project_id IS NOT NULL
    AND status.num IN (1, 1.4, 1.5, 1.9, 2)
    AND (hold IS NULL
         OR (hold.num IS NULL AND hold.text IS NULL AND hold.flag IS NULL)
         OR hold.num = 0 OR hold.text = '' OR hold.flag = false)
)
SELECT project_id FROM active
