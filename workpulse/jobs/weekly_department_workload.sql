-- Weekly events, complexity and work minutes per department, with the change against the
-- week before, if the department has data for it.
WITH ranked AS (
  SELECT id, department_id,
         row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
  FROM staff
), dims AS (
  SELECT r.id AS employees_id, r.department_id, d.name AS department_name
  FROM ranked r JOIN departments d ON d.id = r.department_id
  WHERE r.rn = 1
), timed AS (
  SELECT *, floor(epoch_us(end_date) / 1000000) - floor(epoch_us(start_date) / 1000000) AS secs
  FROM activity_log
), enriched AS (
  SELECT a.employees_id, a.action, a.location, a.start_date, a.end_date, s.department_id,
         c.action AS activity, coalesce(c.category, 'unknown') AS category, c.complexity,
         CAST(sign(a.secs) * floor((abs(a.secs) + 30) / 60) AS BIGINT) AS duration_minutes,
         s.department_name
  FROM timed a
  JOIN dims s ON s.employees_id = a.employees_id
  LEFT JOIN action_catalog c ON c.action = a.action
), weekly AS (
  SELECT department_name, CAST(date_trunc('week', timezone('UTC', start_date)) AS DATE) AS week_start,
         count(*) AS events, CAST(sum(complexity) AS BIGINT) AS total_complexity,
         CAST(sum(duration_minutes) FILTER (WHERE category = 'work') AS BIGINT) AS work_minutes
  FROM enriched GROUP BY ALL
)
SELECT department_name, week_start, events, total_complexity, work_minutes,
       CASE WHEN lag(week_start) OVER w + INTERVAL 7 DAY = week_start THEN total_complexity - lag(total_complexity) OVER w END AS complexity_change,
       CASE WHEN lag(week_start) OVER w + INTERVAL 7 DAY = week_start THEN work_minutes - lag(work_minutes) OVER w END AS work_minutes_change
FROM weekly
WINDOW w AS (PARTITION BY department_name ORDER BY week_start)
