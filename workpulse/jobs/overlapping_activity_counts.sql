-- Per employee: usable events and unordered pairs of positive-length intervals sharing an instant.
WITH u AS (
  SELECT employees_id, start_date AS s, end_date AS e, row_number() OVER () AS rid
  FROM activity_log WHERE end_date IS NOT NULL AND end_date >= start_date
), pairs AS (
  SELECT a.employees_id, count(*) AS p
  FROM u a JOIN u b ON a.employees_id = b.employees_id AND a.rid < b.rid
                   AND a.e > a.s AND b.e > b.s AND a.s < b.e AND b.s < a.e
  GROUP BY a.employees_id
)
SELECT u.employees_id, count(*) AS events, CAST(coalesce(max(p.p), 0) AS BIGINT) AS overlapping_pairs
FROM u LEFT JOIN pairs p ON p.employees_id = u.employees_id
GROUP BY u.employees_id
