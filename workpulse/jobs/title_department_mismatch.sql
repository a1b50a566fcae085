-- Current employees whose title is not one their department gives.
WITH cur AS (
  SELECT id, department_id, employee_position FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
    FROM staff) s WHERE rn = 1
), titles AS (
  SELECT DISTINCT d.id AS department_id, t.title
  FROM departments d JOIN job_titles t ON t.department_key = upper(d.name)
)
SELECT c.id, c.department_id, c.employee_position
FROM cur c
WHERE c.department_id IN (SELECT department_id FROM titles)
  AND NOT EXISTS (SELECT 1 FROM titles t WHERE t.department_id = c.department_id AND t.title = c.employee_position)
