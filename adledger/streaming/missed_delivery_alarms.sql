WITH booked AS (
  SELECT DISTINCT dt, project_id, slot_id, dt + INTERVAL 36 HOUR AS due_at
  FROM (
    SELECT project_id, slot_id,
           CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE)
                WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END AS dt
    FROM (SELECT dt_text, project_id, slot_id FROM schedule_history
          UNION ALL
          SELECT dt_text, project_id, slot_id FROM schedule_current) AS sheets) AS landed
  WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
)
SELECT b.dt, b.project_id, b.slot_id, b.due_at,
       (SELECT max(f.dt) FROM delivery_feed AS f
        WHERE f.project_id = b.project_id AND f.slot_id = b.slot_id AND f.dt < b.dt AND f.pushed_at <= b.due_at) AS last_dt
FROM booked AS b
WHERE b.due_at BETWEEN (SELECT min(pushed_at) FROM delivery_feed) AND (SELECT max(pushed_at) FROM delivery_feed)
  AND NOT EXISTS (SELECT 1 FROM delivery_feed AS f
                  WHERE f.dt = b.dt AND f.project_id = b.project_id AND f.slot_id = b.slot_id AND f.pushed_at <= b.due_at)
