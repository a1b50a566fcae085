-- Each arrival with the employee's first departure starting at or after it,
-- unless another arrival starts strictly between them.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', arrived_at) AS arrived_at, timezone('UTC', left_at) AS left_at)
FROM (
  WITH arr AS (SELECT employees_id, start_date AS t FROM activity_log WHERE action = 'Arriving'),
  dep AS (
    SELECT employees_id, start_date AS ds, end_date AS de FROM activity_log
    WHERE action IN ('Leaving', 'left') AND end_date IS NOT NULL
  ), firsts AS (
    SELECT a.employees_id, a.t,
           (SELECT min(d.ds) FROM dep d WHERE d.employees_id = a.employees_id AND d.ds >= a.t) AS dep_start,
           (SELECT min(b.t) FROM arr b WHERE b.employees_id = a.employees_id AND b.t > a.t) AS next_arrival
    FROM arr a
  ), resolved AS (
    SELECT f.employees_id, f.t,
           CASE WHEN f.dep_start IS NOT NULL AND (f.next_arrival IS NULL OR f.next_arrival >= f.dep_start)
                THEN (SELECT min(d.de) FROM dep d WHERE d.employees_id = f.employees_id AND d.ds = f.dep_start)
           END AS left_at
    FROM firsts f
  )
  SELECT employees_id, t AS arrived_at, left_at,
         CAST(floor((epoch_us(left_at) - epoch_us(t)) / 60000000) AS BIGINT) AS shift_minutes
  FROM resolved
) AS result
