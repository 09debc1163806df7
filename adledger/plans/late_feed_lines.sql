WITH late AS (
  SELECT row_number() OVER () AS line_id,
         line_no, file_name, dt, project_id, slot_id, impressions, clicks,
         strptime(regexp_extract(file_name, 'd_(\d{8})', 1), '%Y%m%d')::DATE AS run_date,
         CAST(regexp_extract(file_name, 'push_(\d+)d_', 1) AS INTEGER) AS k
  FROM delivery_feed
  WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
)
SELECT any_value(l.file_name) AS file_name, any_value(l.line_no) AS line_no,
       any_value(l.run_date) AS run_date, any_value(l.k) AS k,
       any_value(l.dt) AS dt, any_value(l.project_id) AS project_id,
       any_value(l.slot_id) AS slot_id,
       any_value(l.impressions) AS impressions, any_value(l.clicks) AS clicks,
       count(*) AS ledger_rows,
       min(g.impressions) AS ledger_min_impressions,
       max(g.impressions) AS ledger_max_impressions,
       min(g.clicks) AS ledger_min_clicks,
       max(g.clicks) AS ledger_max_clicks
FROM late l
JOIN ledger g ON g.dt = l.dt AND g.project_id = l.project_id AND g.slot_id = l.slot_id
WHERE l.dt < l.run_date - l.k
GROUP BY l.line_id
HAVING bool_or(g.impressions IS DISTINCT FROM l.impressions)
    OR bool_or(g.clicks IS DISTINCT FROM l.clicks)
