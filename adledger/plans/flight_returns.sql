-- Per booking flight: delivery on its days, free delivery after them, and the booked cost of its days.
WITH landed AS (
    SELECT 0 AS src, line_no, trim(regexp_replace(dt_text, '[\s\x{3000}]', ' ', 'g')) AS t, project_id, slot_id, actual_cost FROM schedule_history
    UNION ALL
    SELECT 1, line_no, trim(regexp_replace(dt_text, '[\s\x{3000}]', ' ', 'g')), project_id, slot_id, actual_cost FROM schedule_current
), dated AS (
    SELECT src, line_no, project_id, slot_id, actual_cost,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}') OR regexp_full_match(t, '\d{4}/\d{1,2}/\d{1,2}')
                THEN try_cast(replace(t, '/', '-') AS DATE) END AS dt
    FROM landed
), booked AS (
    SELECT dt, project_id, slot_id, arg_min(row(actual_cost), (src, line_no)) AS first_row
    FROM dated WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT dt, project_id, slot_id, first_row[1] AS actual_cost,
           dt - (row_number() OVER (PARTITION BY project_id, slot_id ORDER BY dt))::INTEGER AS island
    FROM booked
), flights AS (
    SELECT project_id, slot_id, min(dt) AS start_dt, max(dt) AS end_dt, coalesce(sum(actual_cost), 0)::DECIMAL(28,2) AS actual_cost
    FROM numbered GROUP BY project_id, slot_id, island
), delivered AS (
    SELECT dt, project_id, slot_id, max(impressions) AS impressions FROM ledger
    WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL AND impressions IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT d.*, f.start_dt, coalesce(d.dt <= f.end_dt, false) AS booked
    FROM delivered d ASOF LEFT JOIN flights f ON d.project_id = f.project_id AND d.slot_id = f.slot_id AND d.dt >= f.start_dt
), sums AS (
    SELECT project_id, slot_id, start_dt,
           coalesce(sum(impressions) FILTER (booked), 0)::BIGINT AS booked_impressions,
           coalesce(sum(impressions) FILTER (NOT booked), 0)::BIGINT AS residual_impressions,
           count(*) FILTER (NOT booked AND impressions > 0) AS residual_days
    FROM placed GROUP BY ALL
)
SELECT f.project_id, f.slot_id, f.start_dt, f.end_dt, coalesce(s.booked_impressions, 0) AS booked_impressions,
       coalesce(s.residual_impressions, 0) AS residual_impressions, coalesce(s.residual_days, 0) AS residual_days, f.actual_cost
FROM flights f LEFT JOIN sums s USING (project_id, slot_id, start_dt)
UNION ALL
SELECT project_id, slot_id, NULL, NULL, booked_impressions, residual_impressions, residual_days, NULL FROM sums WHERE start_dt IS NULL
