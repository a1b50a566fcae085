"""Streaming sources: lake tables as file streams and topics as record streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.schemas import ACTIVITY_TOPIC, MESSAGES, STAFF_TOPIC, TABLE_SCHEMAS
from workpulse.sinks.topics import Transport


def stream_folder(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files holding table ``name`` (for example a landing
    zone), read as a stream under the table's schema; every new file becomes
    new rows, and folder values such as ``year=2024`` are read as columns."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def file_or_folder(root: str, name: str) -> str:
    """A pattern for table ``name`` that streams accept for a file as for a folder of files."""
    return f"{root}/{name}.parque[t]"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``<name>.parquet`` in the folder ``root``, a single file or a folder of part
    files, read as a file stream (new files become new rows)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_or_folder(root, name))


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Rows as Kafka's source gives them, under the message columns; values stay bytes."""
    return raw.select(
        F.col("key").cast("string").alias("msg_key"), "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("published_at"), "value")


def stream_avro_messages(spark: SparkSession, transport: Transport, topics=(STAFF_TOPIC, ACTIVITY_TOPIC)) -> DataFrame:
    """Topic records with binary Avro values as a stream, for ``avro_values``.

    ``kind='kafka'`` subscribes to ``topics``; ``kind='files'`` streams the
    landed ``avro_messages`` table under the transport's root.
    """
    if transport.kind == "kafka":
        return kafka_messages(spark.readStream.format("kafka").options(**transport.options).option("subscribe", ",".join(topics)).load())
    return stream_table(spark, transport.root, "avro_messages").where(F.col("topic").isin(*topics))


def stream_topic_records(spark: SparkSession, transport: Transport, topics=None,
                         messages_root: str | None = None) -> DataFrame:
    """Raw topic records as a stream with the message columns.

    ``kind='kafka'`` subscribes to ``topics`` and maps Kafka's columns onto the
    message layout (payload as text).  ``kind='files'`` streams the landed
    ``activity_messages`` table under ``messages_root``.
    """
    if transport.kind == "kafka":
        raw = (spark.readStream.format("kafka").options(**transport.options)
               .option("subscribe", ",".join(topics)).load())
        return kafka_messages(raw).withColumn("value", F.col("value").cast("string")).withColumnRenamed("value", "payload")
    if transport.kind == "files":
        stream = spark.readStream.schema(MESSAGES).parquet(
            file_or_folder(messages_root or transport.root, "activity_messages"))
        return stream.where(F.col("topic").isin(*topics)) if topics else stream
    raise ValueError(f"unknown transport kind {transport.kind!r}")
