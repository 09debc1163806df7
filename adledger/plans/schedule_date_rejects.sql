SELECT CAST(src AS INTEGER) AS src, line_no, dt_text
FROM (SELECT 0 AS src, line_no, dt_text FROM schedule_history
      UNION ALL SELECT 1, line_no, dt_text FROM schedule_current) AS sheets
WHERE dt_text IS NOT NULL AND (CASE WHEN regexp_matches(trim(dt_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(dt_text), '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN CAST(try_strptime(trim(dt_text), '%Y/%m/%d') AS DATE) END) IS NULL
