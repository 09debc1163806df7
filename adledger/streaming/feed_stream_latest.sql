SELECT dt, project_id, slot_id,
       arg_max_null(impressions, (pushed_at, line_no)) AS impressions,
       arg_max_null(clicks, (pushed_at, line_no)) AS clicks,
       arg_max(file_name, (pushed_at, line_no)) AS file_name,
       arg_max(line_no, (pushed_at, line_no)) AS line_no,
       max(pushed_at) AS pushed_at
FROM delivery_feed WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
GROUP BY dt, project_id, slot_id
