-- Activity rows with every record field present, as exported.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT id, employees_id, action, location, start_date, end_date FROM activity_log
  WHERE id IS NOT NULL AND employees_id IS NOT NULL AND action IS NOT NULL AND location IS NOT NULL
    AND start_date IS NOT NULL AND end_date IS NOT NULL
) AS result
