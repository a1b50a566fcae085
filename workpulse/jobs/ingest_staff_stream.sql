-- Valid staff messages appended to a curated staff table.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM (
  WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM activity_messages WHERE topic = 'employees'
  ), checked AS (
    SELECT *,
           json_type(j) = 'OBJECT'
           AND coalesce(json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) IS NOT NULL, false)
           AND coalesce(json_type(j, '$.department_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.department_id') AS BIGINT) IS NOT NULL, false)
           AND coalesce(json_type(j, '$.created_at') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.created_at') AS BIGINT) IS NOT NULL, false)
           AND coalesce(json_type(j, '$.full_name') = 'VARCHAR', false)
           AND coalesce(json_type(j, '$.employee_position') = 'VARCHAR', false)
           AND coalesce(json_type(j, '$.contact_info') = 'VARCHAR', false) AS valid
    FROM parsed
  ), decoded AS (
    SELECT CAST(json_extract_string(j, '$.id') AS BIGINT) AS id,
           json_extract_string(j, '$.full_name') AS full_name,
           json_extract_string(j, '$.employee_position') AS employee_position,
           json_extract_string(j, '$.contact_info') AS contact_info,
           CAST(json_extract_string(j, '$.department_id') AS BIGINT) AS department_id,
           make_timestamptz(CAST(json_extract_string(j, '$.created_at') AS BIGINT) * 1000) AS created_at
    FROM checked WHERE valid
  )
  SELECT * FROM decoded
) AS result
