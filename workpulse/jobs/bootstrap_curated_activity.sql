-- A new curated activity table holds the first refresh window's rows.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT id, employees_id, action, location, start_date, end_date,
         CAST(timezone('UTC', start_date) AS DATE) AS start_date_day
  FROM activity_log
  WHERE start_date >= TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS}) AND start_date <= TIMESTAMPTZ '${AS_OF}+00'
) AS result
