-- Rows appended by one refresh of both curated tables with the same clock.
WITH stf_cand AS (
  SELECT id, full_name, employee_position, contact_info, department_id, created_at, count(*) AS k
  FROM staff
  WHERE created_at >= TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS}) AND created_at <= TIMESTAMPTZ '${AS_OF}+00'
  GROUP BY ALL
), stf_cur AS (
  SELECT id, full_name, employee_position, contact_info, department_id, created_at, count(*) AS j
  FROM curated_staff GROUP BY ALL
), stf_excess AS (
  SELECT c.*, c.k - coalesce(t.j, 0) AS n
  FROM stf_cand c LEFT JOIN stf_cur t
    ON c.id IS NOT DISTINCT FROM t.id AND c.full_name IS NOT DISTINCT FROM t.full_name
   AND c.employee_position IS NOT DISTINCT FROM t.employee_position
   AND c.contact_info IS NOT DISTINCT FROM t.contact_info
   AND c.department_id IS NOT DISTINCT FROM t.department_id AND c.created_at IS NOT DISTINCT FROM t.created_at
),
stf_rows AS (SELECT count(*) AS n FROM stf_excess, range(n) r WHERE n > 0),
act_cand AS (
  SELECT id, employees_id, action, location, start_date, end_date,
         CAST(timezone('UTC', start_date) AS DATE) AS start_date_day, count(*) AS k
  FROM activity_log
  WHERE start_date >= TIMESTAMPTZ '${AS_OF}+00' - to_hours(${HOURS}) AND start_date <= TIMESTAMPTZ '${AS_OF}+00'
  GROUP BY ALL
), act_cur AS (
  SELECT id, employees_id, action, location, start_date, end_date, start_date_day, count(*) AS j
  FROM curated_activity GROUP BY ALL
), act_excess AS (
  SELECT c.*, c.k - coalesce(t.j, 0) AS n
  FROM act_cand c LEFT JOIN act_cur t
    ON c.id IS NOT DISTINCT FROM t.id AND c.employees_id IS NOT DISTINCT FROM t.employees_id
   AND c.action IS NOT DISTINCT FROM t.action AND c.location IS NOT DISTINCT FROM t.location
   AND c.start_date IS NOT DISTINCT FROM t.start_date AND c.end_date IS NOT DISTINCT FROM t.end_date
   AND c.start_date_day IS NOT DISTINCT FROM t.start_date_day
),
act_rows AS (SELECT count(*) AS n FROM act_excess, range(n) r WHERE n > 0)
SELECT 'curated_staff' AS table_name, (SELECT n FROM stf_rows) AS rows_appended
UNION ALL
SELECT 'curated_activity', (SELECT n FROM act_rows)
