-- First arrival, last departure and events per employee and UTC day.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', first_arrival) AS first_arrival, timezone('UTC', last_leaving) AS last_leaving)
FROM (
  SELECT employees_id, CAST(timezone('UTC', start_date) AS DATE) AS day, count(*) AS events,
         min(start_date) FILTER (WHERE action = 'Arriving') AS first_arrival,
         max(end_date) FILTER (WHERE action IN ('Leaving', 'left')) AS last_leaving
  FROM activity_log GROUP BY ALL
) AS result
