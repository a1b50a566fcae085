-- Per employee: events, distinct actions and minutes per category.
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
)
SELECT employees_id, count(*) AS events, count(DISTINCT action) AS distinct_actions,
       CAST(coalesce(sum(duration_minutes) FILTER (WHERE category = 'work'), 0) AS BIGINT) AS work_minutes,
       CAST(coalesce(sum(duration_minutes) FILTER (WHERE category = 'necessity'), 0) AS BIGINT) AS necessity_minutes,
       CAST(coalesce(sum(duration_minutes) FILTER (WHERE category = 'shift'), 0) AS BIGINT) AS shift_minutes,
       CAST(coalesce(sum(duration_minutes) FILTER (WHERE category = 'fun'), 0) AS BIGINT) AS fun_minutes,
       CAST(coalesce(sum(duration_minutes) FILTER (WHERE category = 'unknown'), 0) AS BIGINT) AS unknown_minutes
FROM enriched GROUP BY employees_id
