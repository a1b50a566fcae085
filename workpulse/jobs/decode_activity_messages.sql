-- Valid activity topic records decoded into typed activity columns.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', published_at) AS published_at, timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM activity_messages WHERE topic = 'employees_activity'
  ), checked AS (
    SELECT *,
           json_type(j) = 'OBJECT'
           AND coalesce(json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) IS NOT NULL, false)
           AND coalesce(json_type(j, '$.employees_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.employees_id') AS BIGINT) IS NOT NULL, false)
           AND coalesce(json_type(j, '$.start_date') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.start_date') AS BIGINT) IS NOT NULL, false)
           AND coalesce(json_type(j, '$.end_date') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.end_date') AS BIGINT) IS NOT NULL, false)
           AND coalesce(json_type(j, '$.action') = 'VARCHAR', false)
           AND coalesce(json_type(j, '$.location') = 'VARCHAR', false) AS valid
    FROM parsed
  )
  SELECT kafka_partition, kafka_offset, published_at, msg_key,
         CAST(json_extract_string(j, '$.id') AS BIGINT) AS id,
         CAST(json_extract_string(j, '$.employees_id') AS BIGINT) AS employees_id,
         json_extract_string(j, '$.action') AS action,
         json_extract_string(j, '$.location') AS location,
         make_timestamptz(CAST(json_extract_string(j, '$.start_date') AS BIGINT) * 1000) AS start_date,
         make_timestamptz(CAST(json_extract_string(j, '$.end_date') AS BIGINT) * 1000) AS end_date
  FROM checked WHERE valid
) AS result
