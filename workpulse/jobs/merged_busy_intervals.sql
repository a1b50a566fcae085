-- Per employee: maximal periods of overlapping or touching closed intervals.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', busy_start) AS busy_start, timezone('UTC', busy_end) AS busy_end)
FROM (
  WITH u AS (
    SELECT employees_id, start_date AS s, end_date AS e
    FROM activity_log WHERE end_date IS NOT NULL AND end_date >= start_date
  ), m AS (
    SELECT *, max(e) OVER (PARTITION BY employees_id ORDER BY s, e
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM u
  ), g AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY employees_id ORDER BY s, e RANGE UNBOUNDED PRECEDING) AS grp
    FROM m
  )
  SELECT employees_id, min(s) AS busy_start, max(e) AS busy_end, count(*) AS events
  FROM g GROUP BY employees_id, grp
) AS result
