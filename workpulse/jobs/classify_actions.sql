-- Each event with category and complexity from the taxonomy; unmatched actions are 'unknown'.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT a.id, a.employees_id, a.action, a.location, a.start_date, a.end_date,
         c.action AS activity, coalesce(c.category, 'unknown') AS category, c.complexity
  FROM activity_log a LEFT JOIN action_catalog c ON c.action = a.action
) AS result
