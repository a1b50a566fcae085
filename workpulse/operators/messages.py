"""Operators over raw topic records: redelivery removal and partition audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["msg_key", "topic", "kafka_partition", "kafka_offset", "published_at", "payload"]
MESSAGE_IDENTITY = ["topic", "msg_key", "payload"]


def first_delivery(messages: DataFrame) -> DataFrame:
    """One record per (topic, key, payload): the first published.

    Ties on ``published_at`` go to the smaller (partition, offset).  A
    ``min`` over a struct is an ordinary hash aggregate, combined map-side, so
    a message redelivered many times never gathers in one task.
    """
    first = F.min(F.struct("published_at", "kafka_partition", "kafka_offset"))
    return (messages.groupBy(*MESSAGE_IDENTITY).agg(first.alias("_first"))
            .select("msg_key", "topic",
                    F.col("_first.kafka_partition").alias("kafka_partition"),
                    F.col("_first.kafka_offset").alias("kafka_offset"),
                    F.col("_first.published_at").alias("published_at"),
                    "payload"))


def topic_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: counts, offset range, gaps and redeliveries.

    Distinct counts are exact; Spark expands them into a two-level aggregate
    keyed by (partition, value), which spreads a large partition over tasks.
    """
    per_partition = messages.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.count_distinct("msg_key", "payload").alias("distinct_messages"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
    return per_partition.select(
        "topic", "kafka_partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "distinct_keys",
        (F.col("records") - F.col("distinct_messages")).alias("redelivered"),
        "first_published", "last_published",
    )
