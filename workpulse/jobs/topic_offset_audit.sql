-- Per topic partition: counts, offset range, gaps, distinct keys and redeliveries.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', first_published) AS first_published, timezone('UTC', last_published) AS last_published)
FROM (
  SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
         max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
         count(DISTINCT msg_key) AS distinct_keys,
         count(*) - count(DISTINCT (msg_key, payload)) AS redelivered,
         min(published_at) AS first_published, max(published_at) AS last_published
  FROM activity_messages GROUP BY topic, kafka_partition
) AS result
