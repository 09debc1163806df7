WITH landed_feed AS (
  SELECT line_no, file_name, pushed_at, dt, project_id, slot_id, creative, impressions, clicks,
         CAST(strptime(regexp_extract(file_name, 'd_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS run_date,
         CAST(regexp_extract(file_name, 'push_([0-9]+)d_', 1) AS INTEGER) AS k
  FROM delivery_feed
)
SELECT line_no, file_name, pushed_at, dt, project_id, slot_id, creative, impressions, clicks,
       run_date, k,
       CASE WHEN dt IS NOT NULL THEN dt BETWEEN run_date - k AND run_date - 1 END AS in_window
FROM landed_feed
