-- Version history per id over distinct staff rows, with validity ranges.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to)
FROM (
  SELECT id, full_name, employee_position, contact_info, department_id, created_at,
         CAST(row_number() OVER w AS INTEGER) AS version,
         created_at AS valid_from,
         lead(created_at) OVER w AS valid_to
  FROM (SELECT DISTINCT * FROM staff) s
  WINDOW w AS (PARTITION BY id ORDER BY created_at, department_id, full_name, employee_position,
               contact_info NULLS FIRST)
) AS result
