"""Topic streams: validation, landing, ingest, alerts and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workpulse.functions.records import RecordSpec, split_valid
from workpulse.functions.time import time_partition_values, utc_day
from workpulse.operators.messages import first_delivery


def start_file_sink(df: DataFrame, path: str, checkpoint: str, partition_by=(), max_records: int | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once commits.

    The file sink records each batch's files in its ``_spark_metadata`` log,
    so a restarted query neither loses nor repeats rows and readers of the
    folder see only committed files.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def landing_rows(records: DataFrame, spec: RecordSpec, time_col: str, granularity: str) -> DataFrame:
    """Valid typed records with their UTC folder values."""
    valid, _ = split_valid(records, spec)
    values = time_partition_values(F.col(time_col), granularity)
    return valid.select(*spec.columns, *[c.alias(k) for k, c in values.items()])


def quarantine_rows(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Invalid records with their raw payload and the reason."""
    _, rejected = split_valid(records, spec)
    return rejected


def land(records: DataFrame, spec: RecordSpec, path: str, quarantine: str, checkpoint: str,
         time_col: str, granularity: str = "day", max_records: int = 100,
         trigger: dict | None = None) -> list[StreamingQuery]:
    """Land valid records as time-foldered Parquet and quarantine the rest.

    Two queries with their own checkpoints, each exactly-once.
    """
    rows = landing_rows(records, spec, time_col, granularity)
    folders = list(time_partition_values(F.col(time_col), granularity))
    return [
        start_file_sink(rows, path, f"{checkpoint}/landing", folders, max_records, trigger),
        start_file_sink(quarantine_rows(records, spec), quarantine, f"{checkpoint}/quarantine", trigger=trigger),
    ]


def ingest(records: DataFrame, spec: RecordSpec, target: str, quarantine: str, checkpoint: str,
           partition_col: str | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Append valid records straight into a curated table, quarantining the rest.

    For activity the table is foldered by the event's UTC day, so late events
    land in their own day; nothing is dropped for lateness.
    """
    valid, rejected = split_valid(records, spec)
    rows = valid.select(*spec.columns)
    parts = ()
    if partition_col:
        rows = rows.withColumn(partition_col, utc_day(F.col("start_date")))
        parts = (partition_col,)
    return [
        start_file_sink(rows, target, f"{checkpoint}/ingest", parts, trigger=trigger),
        start_file_sink(rejected, quarantine, f"{checkpoint}/quarantine", trigger=trigger),
    ]


def departure_alerts(records: DataFrame, spec: RecordSpec, actions=("Leaving", "left")) -> DataFrame:
    """Valid activity records of departures: partition, offset, employee and end time."""
    valid, _ = split_valid(records, spec)
    return valid.where(F.col("action").isin(*actions)).select(
        "kafka_partition", "kafka_offset", "employees_id", "end_date")


def streaming_first_delivery(records: DataFrame) -> DataFrame:
    """Per (topic, key, payload), the earliest delivery seen so far (update mode).

    The minimum only ever decreases, so the latest emitted value per key is
    the first delivery over everything read.
    """
    return first_delivery(records)
