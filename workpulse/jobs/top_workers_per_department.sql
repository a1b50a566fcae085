-- Top employees by work minutes per department over the trailing window, ties kept.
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

  WHERE a.start_date > TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS})
    AND a.start_date <= TIMESTAMPTZ '${AS_OF}+00'
)
SELECT * FROM (
  SELECT department_name, employees_id, total_minutes,
         CAST(rank() OVER (PARTITION BY department_name ORDER BY total_minutes DESC) AS INTEGER) AS rank
  FROM (SELECT department_name, employees_id, CAST(sum(duration_minutes) AS BIGINT) AS total_minutes
        FROM enriched WHERE category = 'work' GROUP BY ALL) t
  WHERE total_minutes IS NOT NULL
) r WHERE rank <= ${TOP_K}
