-- Each event with the department of its employee's current staff record.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  WITH ranked AS (
    SELECT id, department_id,
           row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
    FROM staff
  )
  SELECT a.id, a.employees_id, a.action, a.location, a.start_date, a.end_date,
         r.department_id, d.name AS department_name
  FROM activity_log a
  JOIN ranked r ON r.id = a.employees_id AND r.rn = 1
  JOIN departments d ON d.id = r.department_id
) AS result
