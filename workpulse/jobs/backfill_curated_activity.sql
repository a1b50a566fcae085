-- Copies of raw activity of the event days 2024-03-20 to 2024-03-28 beyond those the curated table holds.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  WITH cand AS (
    SELECT id, employees_id, action, location, start_date, end_date,
           CAST(timezone('UTC', start_date) AS DATE) AS start_date_day, count(*) AS k
    FROM activity_log
    WHERE start_date >= TIMESTAMPTZ '2024-03-20 00:00:00+00' AND start_date < TIMESTAMPTZ '2024-03-29 00:00:00+00'
    GROUP BY ALL
  ), cur AS (
    SELECT id, employees_id, action, location, start_date, end_date, start_date_day, count(*) AS j
    FROM curated_activity GROUP BY ALL
  ), excess AS (
    SELECT c.*, c.k - coalesce(t.j, 0) AS n
    FROM cand c LEFT JOIN cur t
      ON c.id IS NOT DISTINCT FROM t.id AND c.employees_id IS NOT DISTINCT FROM t.employees_id
     AND c.action IS NOT DISTINCT FROM t.action AND c.location IS NOT DISTINCT FROM t.location
     AND c.start_date IS NOT DISTINCT FROM t.start_date AND c.end_date IS NOT DISTINCT FROM t.end_date
     AND c.start_date_day IS NOT DISTINCT FROM t.start_date_day
  )
  SELECT id, employees_id, action, location, start_date, end_date, start_date_day
  FROM excess, range(n) r WHERE n > 0
) AS result
