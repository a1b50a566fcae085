-- Current employees with no activity in the trailing window.
WITH cur AS (
  SELECT id, department_id FROM (
    SELECT id, department_id,
           row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
    FROM staff) s WHERE rn = 1
)
SELECT id, department_id FROM cur
WHERE id NOT IN (SELECT employees_id FROM activity_log
                 WHERE start_date > TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS})
                   AND start_date <= TIMESTAMPTZ '${AS_OF}+00')
