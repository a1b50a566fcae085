-- Department complexity as the original job computed it.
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
         c.action AS activity, c.category, c.complexity,
         CAST(sign(a.secs) * floor((abs(a.secs) + 30) / 60) AS BIGINT) AS duration_minutes,
         s.department_name
  FROM timed a
  JOIN dims s ON s.employees_id = a.employees_id
  JOIN action_catalog c ON c.action = a.action
  WHERE c.action IN ('Cooking', 'Coding', 'Testing', 'Meeting', 'Brainstorming', 'Parking', 'Playing')
    AND a.start_date > TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS})
    AND CAST(timezone('UTC', a.start_date) AS DATE) = CAST(timezone('UTC', TIMESTAMPTZ '${AS_OF}+00') AS DATE)
)
SELECT department_name, CAST(sum(complexity) AS BIGINT) AS total_complexity
FROM enriched GROUP BY department_name
