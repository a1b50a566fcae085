-- Work seconds per employee and UTC day, and those outside 08:00-18:00 UTC; intervals are cut at midnight.
WITH ranked AS (
SELECT id, department_id,
       row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS rn
FROM staff
), dims AS (
SELECT r.id AS employees_id, r.department_id, d.name AS department_name
FROM ranked r JOIN departments d ON d.id = r.department_id
WHERE r.rn = 1
), timed AS (
SELECT *, floor(epoch_us(end_date) / 1000000) - floor(epoch_us(start_date) / 1000000) AS secs
FROM activity_log
), enriched AS (
SELECT a.employees_id, a.action, a.location, a.start_date, a.end_date, s.department_id,
       c.action AS activity, coalesce(c.category, 'unknown') AS category, c.complexity,
       CAST(sign(a.secs) * floor((abs(a.secs) + 30) / 60) AS BIGINT) AS duration_minutes,
       s.department_name
FROM timed a
JOIN dims s ON s.employees_id = a.employees_id
LEFT JOIN action_catalog c ON c.action = a.action
), work AS (
  SELECT employees_id, epoch_us(start_date) AS s, epoch_us(end_date) AS e
  FROM enriched WHERE category = 'work' AND end_date IS NOT NULL AND end_date > start_date
), pieces AS (
  SELECT employees_id, s, e, unnest(range(CAST(floor(s / 86400000000) AS BIGINT),
                                          CAST(floor((e - 1) / 86400000000) AS BIGINT) + 1)) AS d
  FROM work
), clipped AS (
  SELECT employees_id, d,
         greatest(s, d * 86400000000) AS lo, least(e, (d + 1) * 86400000000) AS hi
  FROM pieces
)
SELECT employees_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day,
       CAST(floor(sum(hi - lo) / 1000000) AS BIGINT) AS work_seconds,
       CAST(floor(sum(hi - lo - greatest(0, least(hi, d * 86400000000 + 18 * 3600000000)
                                            - greatest(lo, d * 86400000000 + 8 * 3600000000))) / 1000000) AS BIGINT)
           AS after_hours_seconds
FROM clipped GROUP BY employees_id, d
