SELECT project_id, CAST(sum(impressions) AS BIGINT) AS total_impressions,
       CAST(coalesce(sum(CASE WHEN resource_class = '余量' THEN impressions END), 0) AS BIGINT) AS residual_impressions,
       CASE WHEN sum(impressions) <> 0
            THEN coalesce(sum(CASE WHEN resource_class = '余量' THEN impressions END), 0) / sum(impressions) END AS share
FROM ledger WHERE project_id IS NOT NULL AND impressions IS NOT NULL
GROUP BY project_id
