WITH dated AS (
  SELECT *, CAST(strptime(regexp_extract(file_name, 'd_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS run_date
  FROM delivery_feed WHERE dt IS NOT NULL
),
last_file AS (
  SELECT dt, arg_max(file_name, (run_date, file_name)) AS file_name FROM dated GROUP BY dt
),
kept AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.dt, d.project_id, d.slot_id ORDER BY d.line_no) AS rn
  FROM dated AS d JOIN last_file AS l ON d.dt = l.dt AND d.file_name = l.file_name
)
SELECT dt, project_id, slot_id, impressions, clicks, file_name, line_no FROM kept WHERE rn = 1
