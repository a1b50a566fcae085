-- A new curated staff table holds the first refresh window's rows.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM (
  SELECT * FROM staff
  WHERE created_at >= TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS}) AND created_at <= TIMESTAMPTZ '${AS_OF}+00'
) AS result
