SELECT report_label, month, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr
FROM (SELECT CASE WHEN contains(media_type, '无线端-') THEN '无线端' ELSE media_type END AS report_label, CAST(date_trunc('month', dt) AS DATE) AS month,
             impressions, clicks
      FROM ledger WHERE impressions IS NOT NULL AND clicks IS NOT NULL) AS t
GROUP BY report_label, month
