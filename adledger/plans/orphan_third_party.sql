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
)
SELECT t.dt, t.project_id, t.slot_id, t.agency_impressions, t.agency_clicks, t.media_impressions, t.media_clicks, t.readings
FROM totals AS t
WHERE NOT EXISTS (SELECT 1 FROM ledger AS l
                  WHERE l.dt = t.dt AND l.project_id = t.project_id AND l.slot_id = t.slot_id)
