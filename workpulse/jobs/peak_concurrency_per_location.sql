-- Largest number of positive-length intervals [start, end) of one location and start day
-- containing a common instant; the maximum is reached at some interval's start.
WITH r AS (
  SELECT location, CAST(timezone('UTC', start_date) AS DATE) AS day, start_date, end_date
  FROM activity_log
  WHERE location IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date
), instants AS (SELECT DISTINCT location, day, start_date AS t FROM r)
SELECT location, day, CAST(max(c) AS BIGINT) AS peak
FROM (SELECT i.location, i.day, i.t, count(*) AS c
      FROM instants i JOIN r ON r.location = i.location AND r.day = i.day
                           AND r.start_date <= i.t AND i.t < r.end_date
      GROUP BY ALL) x
GROUP BY location, day
