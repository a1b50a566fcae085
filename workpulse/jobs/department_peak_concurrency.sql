-- Largest number of positive-length intervals [start, end) of one department and start day
-- containing a common instant; departments come from each employee's current staff record.
WITH ranked AS (
  SELECT id, department_id,
         row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
  FROM staff
), dims AS (
  SELECT r.id AS employees_id, d.name AS department_name
  FROM ranked r JOIN departments d ON d.id = r.department_id
  WHERE r.rn = 1
), r AS (
  SELECT s.department_name, CAST(timezone('UTC', a.start_date) AS DATE) AS day, a.start_date, a.end_date
  FROM activity_log a JOIN dims s ON s.employees_id = a.employees_id
  WHERE a.end_date IS NOT NULL AND a.end_date > a.start_date
), instants AS (SELECT DISTINCT department_name, day, start_date AS t FROM r)
SELECT department_name, day, CAST(max(c) AS BIGINT) AS peak
FROM (SELECT i.department_name, i.day, i.t, count(*) AS c
      FROM instants i JOIN r ON r.department_name = i.department_name AND r.day = i.day
                           AND r.start_date <= i.t AND i.t < r.end_date
      GROUP BY ALL) x
GROUP BY department_name, day
