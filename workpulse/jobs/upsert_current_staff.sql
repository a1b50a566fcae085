-- Current-staff table after merging the window's staff records into the curated current records.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM (
  WITH target AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC,
                   full_name DESC, employee_position DESC, contact_info DESC NULLS LAST) AS rn
                   FROM curated_staff) c WHERE rn = 1
  ), source AS (
    SELECT * FROM staff
    WHERE created_at > TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS}) AND created_at <= TIMESTAMPTZ '${AS_OF}+00'
  ), merged AS (
    SELECT id, full_name, employee_position, contact_info, department_id, created_at FROM target
    UNION ALL
    SELECT id, full_name, employee_position, contact_info, department_id, created_at FROM source
  )
  SELECT id, full_name, employee_position, contact_info, department_id, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC,
                   full_name DESC, employee_position DESC, contact_info DESC NULLS LAST) AS rn FROM merged) m
  WHERE rn = 1
) AS result
