WITH totals AS (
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
ledger_side AS (
  SELECT dt, project_id, slot_id, max(impressions) AS ledger_impressions
  FROM ledger WHERE dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL GROUP BY dt, project_id, slot_id
),
discrepancy AS (
  SELECT l.dt, l.project_id, l.slot_id, l.ledger_impressions, t.agency_impressions,
         t.agency_impressions - l.ledger_impressions AS gap,
         CASE WHEN l.ledger_impressions <> 0 THEN t.agency_impressions / l.ledger_impressions END AS ratio
  FROM ledger_side AS l JOIN totals AS t
    ON l.dt = t.dt AND l.project_id = t.project_id AND l.slot_id = t.slot_id
  WHERE l.ledger_impressions IS NOT NULL AND t.agency_impressions IS NOT NULL
)
SELECT dt, project_id, slot_id, ledger_impressions, agency_impressions, gap, CAST(ratio AS DOUBLE) AS ratio FROM discrepancy
