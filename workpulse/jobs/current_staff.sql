-- Current record per employee id: latest created_at, ties to the larger department_id.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM (
  SELECT id, full_name, employee_position, contact_info, department_id, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC,
                                     full_name DESC, employee_position DESC, contact_info DESC NULLS LAST) AS rn
        FROM staff) s
  WHERE rn = 1
) AS result
