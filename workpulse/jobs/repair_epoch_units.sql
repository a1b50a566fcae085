-- Millisecond counts stored as microseconds (before 1971) scaled back to true microseconds.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT id, employees_id, action, location, s AS start_date, e AS end_date,
         (s IS DISTINCT FROM start_date) OR (e IS DISTINCT FROM end_date) AS repaired
  FROM (SELECT *,
               CASE WHEN start_date < TIMESTAMPTZ '1971-01-01 00:00:00+00'
                    THEN make_timestamptz(epoch_us(start_date) * 1000) ELSE start_date END AS s,
               CASE WHEN end_date < TIMESTAMPTZ '1971-01-01 00:00:00+00'
                    THEN make_timestamptz(epoch_us(end_date) * 1000) ELSE end_date END AS e
        FROM activity_log) a
) AS result
