-- Events started and distinct employees per location and UTC hour.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', hour_start) AS hour_start)
FROM (
  SELECT location, timezone('UTC', date_trunc('hour', timezone('UTC', start_date))) AS hour_start,
         count(*) AS events, count(DISTINCT employees_id) AS employees
  FROM activity_log GROUP BY ALL
) AS result
