-- A layout rewrite keeps exactly the curated rows.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT * FROM curated_activity
) AS result
