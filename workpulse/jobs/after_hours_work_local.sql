-- Work seconds per employee and local day, and those outside 08:00-18:00 in the department's time zone.
WITH ranked AS (
SELECT id, department_id, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, department_id DESC) AS place FROM staff
), work AS (
SELECT a.employees_id, a.start_date AS s, a.end_date AS e, z.time_zone AS zone
FROM activity_log a JOIN ranked r ON r.id = a.employees_id AND r.place = 1
JOIN department_time_zones z ON z.department_id = r.department_id
WHERE a.end_date > a.start_date AND a.action IN (SELECT action FROM action_catalog WHERE category = 'work')
), pieces AS (
SELECT *, unnest(generate_series(date_trunc('day', timezone(zone, s)), timezone(zone, e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS midnight
FROM work
), clipped AS (
SELECT employees_id, CAST(midnight AS DATE) AS day,
       epoch_us(greatest(s, timezone(zone, midnight))) AS low, epoch_us(least(e, timezone(zone, midnight + INTERVAL 1 DAY))) AS high,
       epoch_us(timezone(zone, midnight + INTERVAL 8 HOUR)) AS opens, epoch_us(timezone(zone, midnight + INTERVAL 18 HOUR)) AS closes
FROM pieces
)
SELECT employees_id, day, sum(high - low) / 1e6 AS work_seconds,
       sum(high - low - greatest(0, least(high, closes) - greatest(low, opens))) / 1e6 AS after_hours_seconds
FROM clipped GROUP BY ALL
