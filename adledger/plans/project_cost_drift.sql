WITH landed AS (
  SELECT CAST(src AS INTEGER) AS src, line_no,
         CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END AS dt,
         dt_text, project_id, slot_id, slot_name, media_type,
         CASE WHEN starts_with(media_type, '无线端') THEN 'M' WHEN media_type IS NOT NULL THEN 'PC' END AS device_type,
         resource_class, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions,
         CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks,
         note
  FROM (SELECT 0 AS src, * FROM schedule_history
        UNION ALL
        SELECT 1 AS src, * FROM schedule_current) AS sheets
),
by_key AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, project_id, slot_id ORDER BY src, line_no) AS rn,
              count(*) OVER (PARTITION BY dt, project_id, slot_id) AS listed
    FROM landed) AS ranked
  WHERE rn = 1
),
land AS (
  SELECT dt, stat_dt, project_id, slot_id, media_type, resource_class, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions,
         CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks,
         impressions, clicks, agency_impressions, agency_clicks, media_impressions, media_clicks
  FROM ledger
),
candidates AS (
  SELECT dt, project_id, slot_id, 0 AS src, line_no, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END AS est_impressions, CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END AS est_clicks
  FROM cost_adjustments
  UNION ALL
  SELECT CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END, project_id, slot_id, 1, line_no, planned_cost, actual_cost,
         CASE WHEN est_impressions = '-' THEN 0.0 ELSE CAST(trim(est_impressions) AS DOUBLE) END, CASE WHEN est_clicks = '-' THEN 0.0 ELSE CAST(trim(est_clicks) AS DOUBLE) END
  FROM schedule_current
), corrections AS (
  SELECT dt, project_id, slot_id, CAST(src AS INTEGER) AS src, line_no, planned_cost, actual_cost,
         est_impressions, est_clicks
  FROM (SELECT *, row_number() OVER (PARTITION BY dt, project_id, slot_id ORDER BY src, line_no) AS rn
        FROM candidates) AS ranked
  WHERE rn = 1
),
totals AS (
  SELECT dt, project_id, slot_id,
         CAST(nullif(sum(agency_impressions), 0) AS BIGINT) AS agency_impressions,
         CAST(nullif(sum(agency_clicks), 0) AS BIGINT) AS agency_clicks,
         CAST(nullif(sum(media_impressions), 0) AS BIGINT) AS media_impressions,
         CAST(nullif(sum(media_clicks), 0) AS BIGINT) AS media_clicks,
         count(*) AS readings
  FROM third_party_counts
  WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
  GROUP BY dt, project_id, slot_id
),
restated AS (
  SELECT b.dt,
         b.stat_dt,
         b.project_id,
         b.slot_id,
         b.media_type,
         b.resource_class,
         CASE WHEN c.planned_cost IS NOT NULL THEN c.planned_cost WHEN b.project_id >= 1000 THEN CAST(0 AS DECIMAL(18,2)) ELSE b.planned_cost END AS planned_cost,
         CASE WHEN c.planned_cost IS NOT NULL THEN c.actual_cost WHEN b.project_id >= 1000 THEN CAST(0 AS DECIMAL(18,2)) ELSE b.actual_cost END AS actual_cost,
         CASE WHEN c.planned_cost IS NOT NULL THEN c.est_impressions WHEN b.project_id >= 1000 THEN 0.0 ELSE b.est_impressions END AS est_impressions,
         CASE WHEN c.planned_cost IS NOT NULL THEN c.est_clicks WHEN b.project_id >= 1000 THEN 0.0 ELSE b.est_clicks END AS est_clicks,
         b.impressions,
         b.clicks,
         coalesce(t.agency_impressions, b.agency_impressions) AS agency_impressions,
         coalesce(t.agency_clicks, b.agency_clicks) AS agency_clicks,
         coalesce(t.media_impressions, b.media_impressions) AS media_impressions,
         coalesce(t.media_clicks, b.media_clicks) AS media_clicks
  FROM land AS b
  LEFT JOIN corrections AS c ON b.dt IS NOT DISTINCT FROM c.dt AND b.project_id IS NOT DISTINCT FROM c.project_id AND b.slot_id IS NOT DISTINCT FROM c.slot_id
  LEFT JOIN totals AS t ON b.dt = t.dt AND b.project_id = t.project_id AND b.slot_id = t.slot_id
),
plan_side AS (
  SELECT project_id, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS booked_keys,
         sum(planned_cost) AS booked_planned_cost, sum(actual_cost) AS booked_actual_cost
  FROM by_key WHERE dt IS NOT NULL AND project_id IS NOT NULL
  GROUP BY project_id, CAST(date_trunc('month', dt) AS DATE)
),
ledger_side AS (
  SELECT project_id, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS ledger_rows,
         sum(planned_cost) AS ledger_planned_cost, sum(actual_cost) AS ledger_actual_cost
  FROM restated WHERE project_id IS NOT NULL
  GROUP BY project_id, CAST(date_trunc('month', dt) AS DATE)
)
SELECT coalesce(p.project_id, l.project_id) AS project_id, coalesce(p.month, l.month) AS month,
       coalesce(p.booked_keys, 0) AS booked_keys, coalesce(l.ledger_rows, 0) AS ledger_rows,
       CAST(p.booked_planned_cost AS DECIMAL(28,2)) AS booked_planned_cost,
       CAST(p.booked_actual_cost AS DECIMAL(28,2)) AS booked_actual_cost,
       CAST(l.ledger_planned_cost AS DECIMAL(28,2)) AS ledger_planned_cost,
       CAST(l.ledger_actual_cost AS DECIMAL(28,2)) AS ledger_actual_cost,
       CAST(l.ledger_planned_cost - p.booked_planned_cost AS DECIMAL(29,2)) AS planned_drift
FROM plan_side AS p FULL JOIN ledger_side AS l ON p.project_id = l.project_id AND p.month = l.month
