-- Every pair of events of two departments in one room, with the time they share.
WITH current AS (
  SELECT id, max(row(created_at, department_id)) AS latest FROM staff GROUP BY id),
present AS (
  SELECT a.location, d.name, epoch_us(a.start_date) AS s, epoch_us(a.end_date) AS e
  FROM activity_log a JOIN current c ON a.employees_id = c.id JOIN departments d ON d.id = c.latest[2]
  WHERE a.location IS NOT NULL AND a.end_date > a.start_date)
SELECT a.location, a.name AS department_a, b.name AS department_b,
       CAST(sum(least(a.e, b.e) - greatest(a.s, b.s)) AS DOUBLE) / 3.6e9 AS contact_hours
FROM present a JOIN present b ON a.location = b.location AND a.name < b.name AND a.s < b.e AND b.s < a.e
GROUP BY ALL
