-- Minutes per category within each department, with the category's share.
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
SELECT department_name, category, minutes,
       CASE WHEN sum(minutes) OVER (PARTITION BY department_name) <> 0
            THEN minutes / sum(minutes) OVER (PARTITION BY department_name) END AS share
FROM (SELECT department_name, category, CAST(coalesce(sum(duration_minutes), 0) AS BIGINT) AS minutes
      FROM enriched GROUP BY ALL) m
