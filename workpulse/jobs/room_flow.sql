-- Moves from one room to another per UTC day of the later event.
WITH seen AS (
SELECT DISTINCT employees_id, start_date, location FROM activity_log WHERE location IS NOT NULL
), paired AS (
SELECT *, lag(location) OVER (PARTITION BY employees_id ORDER BY start_date, location) AS from_location FROM seen
)
SELECT CAST(start_date AS DATE) AS day, from_location, location AS to_location,
       count(*) AS moves, count(DISTINCT employees_id) AS employees
FROM paired WHERE from_location <> location GROUP BY ALL
