-- Sessions (30-minute gap), their events and whole minutes per department of the employee's current record.
WITH m AS (
  SELECT employees_id, start_date AS s,
         max(start_date) OVER (PARTITION BY employees_id ORDER BY start_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_s
  FROM activity_log
), g AS (
  SELECT *, sum(CASE WHEN prev_s IS NULL OR s >= prev_s + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY employees_id ORDER BY s RANGE UNBOUNDED PRECEDING) AS grp
  FROM m
), sessions AS (
  SELECT employees_id, min(s) AS session_start, max(s) + INTERVAL 30 MINUTE AS session_end, count(*) AS events
  FROM g GROUP BY employees_id, grp
), ranked AS (
  SELECT id, department_id,
         row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
  FROM staff
), dims AS (
  SELECT r.id AS employees_id, d.name AS department_name
  FROM ranked r JOIN departments d ON d.id = r.department_id
  WHERE r.rn = 1
)
SELECT d.department_name, count(*) AS sessions, CAST(sum(x.events) AS BIGINT) AS events,
       CAST(sum(floor((epoch_us(x.session_end) - epoch_us(x.session_start)) / 60000000)) AS BIGINT)
           AS total_session_minutes,
       CAST(max(floor((epoch_us(x.session_end) - epoch_us(x.session_start)) / 60000000)) AS BIGINT)
           AS longest_session_minutes
FROM sessions x JOIN dims d ON d.employees_id = x.employees_id
GROUP BY d.department_name
