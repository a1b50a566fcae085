-- Copies of the refresh window's raw staff records beyond those the curated table holds.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM (
  WITH cand AS (
    SELECT id, full_name, employee_position, contact_info, department_id, created_at, count(*) AS k
    FROM staff
    WHERE created_at >= TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS}) AND created_at <= TIMESTAMPTZ '${AS_OF}+00'
    GROUP BY ALL
  ), cur AS (
    SELECT id, full_name, employee_position, contact_info, department_id, created_at, count(*) AS j
    FROM curated_staff GROUP BY ALL
  ), excess AS (
    SELECT c.*, c.k - coalesce(t.j, 0) AS n
    FROM cand c LEFT JOIN cur t
      ON c.id IS NOT DISTINCT FROM t.id AND c.full_name IS NOT DISTINCT FROM t.full_name
     AND c.employee_position IS NOT DISTINCT FROM t.employee_position
     AND c.contact_info IS NOT DISTINCT FROM t.contact_info
     AND c.department_id IS NOT DISTINCT FROM t.department_id AND c.created_at IS NOT DISTINCT FROM t.created_at
  )
  SELECT id, full_name, employee_position, contact_info, department_id, created_at
  FROM excess, range(n) r WHERE n > 0
) AS result
