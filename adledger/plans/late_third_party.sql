SELECT source, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS readings,
       count(CASE WHEN CAST(received_at AS DATE) - dt > 7 THEN 1 END) AS late_readings,
       CAST(max(CAST(received_at AS DATE) - dt) AS INTEGER) AS max_delay_days
FROM third_party_counts WHERE dt IS NOT NULL
GROUP BY source, CAST(date_trunc('month', dt) AS DATE)
