-- Events started in the trailing hours before as_of, lower bound excluded.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date, timezone('UTC', landed_at) AS landed_at)
FROM (
  SELECT * FROM activity_log
  WHERE start_date > TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS})
    AND start_date <= TIMESTAMPTZ '${AS_OF}+00'
) AS result
