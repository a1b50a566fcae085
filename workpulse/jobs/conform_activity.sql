-- Raw activity on the curated columns: the six event fields plus the UTC day of start.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT id, employees_id, action, location, start_date, end_date,
         CAST(timezone('UTC', start_date) AS DATE) AS start_date_day
  FROM activity_log
) AS result
