SELECT file_name, dt, count(*) AS rows, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks
FROM delivery_feed GROUP BY file_name, dt
