WITH chosen AS (
  SELECT * FROM delivery_feed
  WHERE file_name = (SELECT min(file_name) FROM delivery_feed WHERE contains(file_name, '_20240628'))
)
SELECT line_no, file_name, pushed_at, dt, project_id, slot_id, creative, impressions, clicks,
       CAST(regexp_extract(file_name, 'push_([0-9]+)d_', 1) AS INTEGER) AS k,
       CAST(DATE '2024-06-28' - CAST(regexp_extract(file_name, 'push_([0-9]+)d_', 1) AS INTEGER) AS DATE) AS window_start,
       CAST(DATE '2024-06-28' - 1 AS DATE) AS window_end,
       CASE WHEN dt IS NOT NULL THEN dt BETWEEN DATE '2024-06-28' - CAST(regexp_extract(file_name, 'push_([0-9]+)d_', 1) AS INTEGER) AND DATE '2024-06-28' - 1 END AS in_window
FROM chosen
