SELECT media_type, CASE WHEN starts_with(media_type, '无线端') THEN 'M' WHEN media_type IS NOT NULL THEN 'PC' END AS device_type,
       CASE WHEN contains(media_type, '无线端-') THEN '无线端' ELSE media_type END AS report_label, count(*) AS rows
FROM (SELECT media_type FROM ledger UNION ALL SELECT media_type FROM schedule_history
      UNION ALL SELECT media_type FROM schedule_current) AS m
WHERE media_type IS NOT NULL
GROUP BY media_type
