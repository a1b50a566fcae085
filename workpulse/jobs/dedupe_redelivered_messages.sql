-- One record per (topic, key, payload): the earliest published, ties to the smaller partition and offset.
-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', published_at) AS published_at)
FROM (
  SELECT msg_key, topic, kafka_partition, kafka_offset, published_at, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, msg_key, payload
                                     ORDER BY published_at, kafka_partition, kafka_offset) AS rn
        FROM activity_messages) m
  WHERE rn = 1
) AS result
