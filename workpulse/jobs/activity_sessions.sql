-- Per employee sessions: events whose spans [start, start + 30 min) overlap, directly or through others.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', session_start) AS session_start, timezone('UTC', session_end) AS session_end)
FROM (
  WITH m AS (
    SELECT employees_id, start_date AS s,
           max(start_date) OVER (PARTITION BY employees_id ORDER BY start_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_s
    FROM activity_log
  ), g AS (
    SELECT *, sum(CASE WHEN prev_s IS NULL OR s >= prev_s + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY employees_id ORDER BY s RANGE UNBOUNDED PRECEDING) AS grp
    FROM m
  )
  SELECT employees_id, min(s) AS session_start, max(s) + INTERVAL 30 MINUTE AS session_end, count(*) AS events
  FROM g GROUP BY employees_id, grp
) AS result
