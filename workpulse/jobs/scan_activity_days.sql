-- Curated activity of the event days 2024-03-20 to 2024-03-22.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT * FROM curated_activity WHERE start_date_day BETWEEN DATE '2024-03-20' AND DATE '2024-03-22'
) AS result
