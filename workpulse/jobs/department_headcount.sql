-- Current employees per department, with empty departments and unknown department ids.
WITH cur AS (
  SELECT id, department_id FROM (
    SELECT id, department_id,
           row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
    FROM staff) s WHERE rn = 1
), counts AS (SELECT department_id, count(*) AS headcount FROM cur GROUP BY department_id)
SELECT coalesce(d.id, c.department_id) AS department_id, d.name AS department_name,
       coalesce(c.headcount, 0) AS headcount
FROM departments d FULL OUTER JOIN counts c ON c.department_id = d.id
