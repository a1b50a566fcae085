-- Raw activity rows the curated table lacks, with the number of missing copies.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  WITH raw AS (
    SELECT id, employees_id, action, location, start_date, end_date,
           CAST(timezone('UTC', start_date) AS DATE) AS start_date_day, count(*) AS k
    FROM activity_log GROUP BY ALL
  ), cur AS (
    SELECT id, employees_id, action, location, start_date, end_date, start_date_day, count(*) AS j
    FROM curated_activity GROUP BY ALL
  )
  SELECT r.id, r.employees_id, r.action, r.location, r.start_date, r.end_date, r.start_date_day,
         r.k - coalesce(c.j, 0) AS missing
  FROM raw r LEFT JOIN cur c
    ON r.id IS NOT DISTINCT FROM c.id AND r.employees_id IS NOT DISTINCT FROM c.employees_id
   AND r.action IS NOT DISTINCT FROM c.action AND r.location IS NOT DISTINCT FROM c.location
   AND r.start_date IS NOT DISTINCT FROM c.start_date AND r.end_date IS NOT DISTINCT FROM c.end_date
   AND r.start_date_day IS NOT DISTINCT FROM c.start_date_day
  WHERE r.k - coalesce(c.j, 0) > 0
) AS result
