-- One-row data-quality report over raw activity.
SELECT count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log) d) AS duplicate_rows,
       count(*) FILTER (WHERE location IS NULL) AS null_location,
       count(*) FILTER (WHERE end_date IS NULL) AS null_end_date,
       count(*) FILTER (WHERE end_date < start_date) AS negative_duration,
       count(*) FILTER (WHERE start_date < TIMESTAMPTZ '1971-01-01 00:00:00+00') AS unit_suspect,
       count(*) FILTER (WHERE action NOT IN (SELECT action FROM action_catalog)) AS unknown_action,
       count(*) FILTER (WHERE employees_id NOT IN (SELECT id FROM staff)) AS unknown_employee
FROM activity_log
