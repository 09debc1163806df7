WITH chosen AS (
  SELECT * FROM delivery_feed
  WHERE file_name = (SELECT min(file_name) FROM delivery_feed WHERE contains(file_name, '_20240628'))
),
flagged AS (
  SELECT line_no, 'null_dt' AS reason FROM chosen WHERE dt IS NULL
  UNION ALL SELECT line_no, 'null_project' FROM chosen WHERE project_id IS NULL
  UNION ALL SELECT line_no, 'null_slot' FROM chosen WHERE slot_id IS NULL
  UNION ALL SELECT line_no, 'outside_window' FROM chosen
    WHERE dt IS NOT NULL AND NOT (dt BETWEEN DATE '2024-06-28' - CAST(regexp_extract(file_name, 'push_([0-9]+)d_', 1) AS INTEGER) AND DATE '2024-06-28' - 1)
  UNION ALL SELECT line_no, 'negative_count' FROM chosen WHERE impressions < 0 OR clicks < 0
  UNION ALL SELECT a.line_no, 'repeat_line' FROM chosen AS a
    WHERE EXISTS (SELECT 1 FROM chosen AS b
                  WHERE b.line_no < a.line_no AND b.file_name = a.file_name
                    AND b.dt IS NOT DISTINCT FROM a.dt AND b.project_id IS NOT DISTINCT FROM a.project_id
                    AND b.slot_id IS NOT DISTINCT FROM a.slot_id AND b.creative IS NOT DISTINCT FROM a.creative
                    AND b.impressions IS NOT DISTINCT FROM a.impressions
                    AND b.clicks IS NOT DISTINCT FROM a.clicks)
)
SELECT line_no, reason FROM flagged
