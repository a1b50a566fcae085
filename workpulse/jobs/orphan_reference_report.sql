-- Events of unknown employees and current staff of unknown departments.
WITH cur AS (
  SELECT id, department_id FROM (
    SELECT id, department_id,
           row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
    FROM staff) s WHERE rn = 1
)
SELECT 'activity_unknown_employee' AS "check",
       (SELECT count(*) FROM activity_log WHERE employees_id NOT IN (SELECT id FROM staff)) AS rows
UNION ALL
SELECT 'staff_unknown_department',
       (SELECT count(*) FROM cur WHERE department_id NOT IN (SELECT id FROM departments))
