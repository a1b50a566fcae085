-- Each event's duration in whole minutes, endpoints cut to whole seconds, rounded half away from zero.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT employees_id, start_date, end_date,
         CAST(sign(secs) * floor((abs(secs) + 30) / 60) AS BIGINT) AS duration_minutes
  FROM (SELECT *, floor(epoch_us(end_date) / 1000000) - floor(epoch_us(start_date) / 1000000) AS secs
        FROM activity_log) a
) AS result
