SELECT slot_id, residual_impressions, rows,
       CAST(row_number() OVER (ORDER BY residual_impressions DESC, slot_id) AS INTEGER) AS rank
FROM (SELECT slot_id, CAST(sum(impressions) AS BIGINT) AS residual_impressions, count(*) AS rows
      FROM ledger WHERE slot_id IS NOT NULL AND impressions IS NOT NULL AND resource_class = '余量'
      GROUP BY slot_id) AS s
ORDER BY residual_impressions DESC, slot_id
LIMIT 20
