-- Known-action events in a location where that action cannot happen.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date)
FROM (
  SELECT a.id, a.employees_id, a.action, a.location, a.start_date, a.end_date
  FROM activity_log a JOIN action_catalog c ON c.action = a.action
  WHERE a.location IS NOT NULL AND NOT list_contains(c.locations, a.location)
) AS result
