SELECT text,
       CASE WHEN text = '-' THEN 0.0 ELSE TRY_CAST(trim(text) AS DOUBLE) END AS value,
       TRY_CAST(trim(replace(text, '-', '0')) AS DOUBLE) AS legacy_value,
       count(*) AS rows
FROM (SELECT est_impressions AS text FROM ledger UNION ALL SELECT est_clicks AS text FROM ledger UNION ALL SELECT est_impressions AS text FROM schedule_history UNION ALL SELECT est_clicks AS text FROM schedule_history UNION ALL SELECT est_impressions AS text FROM schedule_current UNION ALL SELECT est_clicks AS text FROM schedule_current UNION ALL SELECT est_impressions AS text FROM cost_adjustments UNION ALL SELECT est_clicks AS text FROM cost_adjustments) AS t
WHERE text IS NOT NULL
GROUP BY text
