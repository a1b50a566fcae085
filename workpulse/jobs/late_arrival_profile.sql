-- Events by whole days between event start and landing, with each lag's share.
SELECT lag_days, count(*) AS events, count(DISTINCT employees_id) AS employees,
       count(*) / (SELECT count(*) FROM activity_log) AS share
FROM (SELECT *, CAST(floor((epoch_us(landed_at) - epoch_us(start_date)) / 86400000000) AS BIGINT) AS lag_days
      FROM activity_log) a
GROUP BY lag_days
