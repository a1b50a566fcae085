-- Every event with the staff record in force when it began; 1970 times hold milliseconds.
WITH events AS (
SELECT id, employees_id, action, location,
       CASE WHEN start_date < TIMESTAMPTZ '1971-01-01 00:00:00+00' THEN make_timestamptz(epoch_us(start_date) * 1000) ELSE start_date END AS start_date,
       CASE WHEN end_date < TIMESTAMPTZ '1971-01-01 00:00:00+00' THEN make_timestamptz(epoch_us(end_date) * 1000) ELSE end_date END AS end_date
FROM activity_log
), records AS (
SELECT id, max(department_id) AS department_id,
       CASE WHEN created_at < TIMESTAMPTZ '1971-01-01 00:00:00+00' THEN make_timestamptz(epoch_us(created_at) * 1000) ELSE created_at END AS created
FROM staff GROUP BY ALL
), latest AS (
SELECT id, created, max(department_id) AS department_id FROM records GROUP BY ALL
)
SELECT e.id, e.employees_id, e.action, e.location, e.start_date, e.end_date, CAST(e.start_date AS DATE) AS start_date_day,
       l.created AS in_force_since, l.department_id, d.name AS department_name
FROM events e
ASOF LEFT JOIN latest l ON l.id = e.employees_id AND l.created <= e.start_date
LEFT JOIN departments d ON d.id = l.department_id
