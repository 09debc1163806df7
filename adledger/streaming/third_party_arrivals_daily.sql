SELECT CAST(received_at AS DATE) AS received_date, source, count(*) AS readings,
       CAST(sum(agency_impressions) AS BIGINT) AS agency_impressions
FROM third_party_counts GROUP BY CAST(received_at AS DATE), source
