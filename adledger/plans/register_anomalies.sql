WITH listed AS (
  SELECT project_id, count(*) AS n FROM project_register WHERE project_id IS NOT NULL GROUP BY project_id
), issues AS (
  SELECT row_no, project_id, 'text_status' AS issue FROM project_register WHERE status.text IS NOT NULL
  UNION ALL SELECT row_no, project_id, 'empty_status' FROM project_register
    WHERE status IS NULL OR (status.num IS NULL AND status.text IS NULL AND status.flag IS NULL)
  UNION ALL SELECT row_no, project_id, 'text_hold' FROM project_register WHERE hold.text IS NOT NULL
  UNION ALL SELECT row_no, project_id, 'repeated_project' FROM project_register
    WHERE project_id IN (SELECT project_id FROM listed WHERE n > 1)
  UNION ALL SELECT row_no, project_id, 'no_project' FROM project_register WHERE project_id IS NULL
)
SELECT row_no, project_id, issue FROM issues
