-- The latest event of each employee; of equal ones the last to land, then the greatest action and location.
SELECT employees_id, start_date AS seen_at, action, location, coalesce(action IN ('Leaving', 'left'), false) AS has_left
FROM activity_log
QUALIFY row_number() OVER (PARTITION BY employees_id
  ORDER BY start_date DESC NULLS LAST, landed_at DESC NULLS LAST, action DESC NULLS LAST, location DESC NULLS LAST) = 1
