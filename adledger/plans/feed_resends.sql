SELECT dt, project_id, slot_id, count(DISTINCT file_name) AS files,
       min(impressions) AS min_impressions, max(impressions) AS max_impressions,
       arg_max_null(impressions, (pushed_at, line_no)) AS latest_impressions,
       coalesce(min(impressions) <> max(impressions), false) AS changed
FROM delivery_feed
WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
GROUP BY dt, project_id, slot_id
HAVING count(DISTINCT file_name) >= 2
