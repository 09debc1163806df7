WITH landed_feed AS (
  SELECT line_no, file_name, pushed_at, dt, project_id, slot_id, creative, impressions, clicks,
         CAST(strptime(regexp_extract(file_name, 'd_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS run_date,
         CAST(regexp_extract(file_name, 'push_([0-9]+)d_', 1) AS INTEGER) AS k
  FROM delivery_feed
),
repeats AS (
  SELECT file_name, sum(n - 1) AS repeat_lines FROM (
    SELECT file_name, count(*) AS n FROM delivery_feed
    GROUP BY file_name, dt, project_id, slot_id, creative, impressions, clicks) AS g
  GROUP BY file_name
)
SELECT f.file_name, min(run_date) AS run_date, min(k) AS k, count(*) AS rows,
       count(CASE WHEN dt IS NOT NULL AND NOT (dt BETWEEN run_date - k AND run_date - 1) THEN 1 END) AS outside_window,
       count(CASE WHEN dt IS NULL OR project_id IS NULL OR slot_id IS NULL THEN 1 END) AS null_key_rows,
       CAST(min(r.repeat_lines) AS BIGINT) AS repeat_lines,
       count(DISTINCT CASE WHEN dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
                           THEN (dt, project_id, slot_id) END) AS distinct_keys,
       CAST(sum(impressions) AS BIGINT) AS impressions
FROM landed_feed AS f JOIN repeats AS r ON f.file_name = r.file_name
GROUP BY f.file_name
