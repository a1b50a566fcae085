-- UTC year, month and day folder values of each event's start.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date)
FROM (
  SELECT id, employees_id, start_date,
         strftime(timezone('UTC', start_date), '%Y') AS year,
         strftime(timezone('UTC', start_date), '%m') AS month,
         strftime(timezone('UTC', start_date), '%d') AS day
  FROM activity_log
) AS result
