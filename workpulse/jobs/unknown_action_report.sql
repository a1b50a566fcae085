-- Unlisted action texts with counts, time range and the catalog action they probably mean.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', first_seen) AS first_seen, timezone('UTC', last_seen) AS last_seen)
FROM (
  SELECT u.action, u.events, u.employees, u.first_seen, u.last_seen, c.action AS suggestion
  FROM (SELECT action, count(*) AS events, count(DISTINCT employees_id) AS employees,
               min(start_date) AS first_seen, max(start_date) AS last_seen
        FROM activity_log WHERE action NOT IN (SELECT action FROM action_catalog)
        GROUP BY action) u
  LEFT JOIN action_catalog c ON lower(c.action) = lower(trim(u.action))
) AS result
