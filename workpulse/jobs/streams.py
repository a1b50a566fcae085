"""Streaming jobs run to completion over everything currently available.

Each job starts its query with an ``availableNow`` trigger, so it processes
what is there and stops, exactly as a continuously running query would have
processed it, then returns the sink's contents.  Outputs and checkpoints go
to fresh folders under the session's checkpoint directory; rerunning a query
on the same checkpoint resumes it without repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from workpulse.functions.records import ACTIVITY_RECORD, STAFF_RECORD
from workpulse.jobs._io import tables
from workpulse.schemas import ACTIVITY_EVENT, CURATED_ACTIVITY, ENRICHED, ENRICHED_COLUMNS, STAFF
from workpulse.session import configure, scratch_path
from workpulse.sinks.index import IndexSink, read_index
from workpulse.sinks.topics import Transport
from workpulse.streaming import aggregates, avro_values, sessions, topics
from workpulse.streaming.changelog import latest_view, run_to_end, write_changelog
from workpulse.streaming.report import report_batch_writer
from workpulse.streaming.sources import stream_avro_messages, stream_table, stream_topic_records
from workpulse.plans.report import DETAIL_INDEX

STATIC_TABLES = ("staff", "departments", "action_catalog")


def _records(spark: SparkSession, root: str, topic_names) -> DataFrame:
    configure(spark)
    return stream_topic_records(spark, Transport("files", root), topic_names)


def departure_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Departures emitted continuously from the activity topic."""
    alerts = topics.departure_alerts(_records(spark, root, [ACTIVITY_RECORD.topic]), ACTIVITY_RECORD)
    out = scratch_path(spark, "departure_alerts")
    run_to_end(topics.start_file_sink(alerts, out, f"{out}_checkpoint"))
    return spark.read.schema(alerts.schema).parquet(out)


def _landing_schema(fields: T.StructType, folders) -> T.StructType:
    return T.StructType(fields.fields + [T.StructField(f, T.StringType()) for f in folders])


def land_activity_topic(spark: SparkSession, root: str, granularity: str = "year", max_records: int = 100) -> DataFrame:
    """The activity topic landed as Parquet foldered by UTC year of start; read back."""
    records = _records(spark, root, [ACTIVITY_RECORD.topic])
    path = scratch_path(spark, "raw_activity")
    for q in topics.land(records, ACTIVITY_RECORD, path, f"{path}_quarantine", f"{path}_checkpoint",
                         "start_date", granularity, max_records):
        run_to_end(q)
    levels = ["year", "month", "day", "hour"]
    folders = levels[: levels.index(granularity) + 1]
    return spark.read.schema(_landing_schema(ACTIVITY_EVENT, folders)).parquet(path)


def land_staff_topic(spark: SparkSession, root: str, max_records: int = 100) -> DataFrame:
    """The staff topic landed as Parquet foldered by UTC year/month/day of creation; read back."""
    records = _records(spark, root, [STAFF_RECORD.topic])
    path = scratch_path(spark, "raw_staff")
    for q in topics.land(records, STAFF_RECORD, path, f"{path}_quarantine", f"{path}_checkpoint",
                         "created_at", "day", max_records):
        run_to_end(q)
    return spark.read.schema(_landing_schema(STAFF, ["year", "month", "day"])).parquet(path)


def ingest_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """The activity topic ingested straight into a curated table by event day; rows appended."""
    records = _records(spark, root, [ACTIVITY_RECORD.topic])
    path = scratch_path(spark, "curated_activity_stream")
    for q in topics.ingest(records, ACTIVITY_RECORD, path, f"{path}_quarantine", f"{path}_checkpoint",
                           "start_date_day"):
        run_to_end(q)
    return spark.read.schema(CURATED_ACTIVITY).parquet(path)


def ingest_staff_stream(spark: SparkSession, root: str) -> DataFrame:
    """The staff topic ingested straight into a curated staff table; rows appended."""
    records = _records(spark, root, [STAFF_RECORD.topic])
    path = scratch_path(spark, "curated_staff_stream")
    for q in topics.ingest(records, STAFF_RECORD, path, f"{path}_quarantine", f"{path}_checkpoint"):
        run_to_end(q)
    return spark.read.schema(STAFF).parquet(path)


def _activity_stream(spark: SparkSession, root: str):
    configure(spark)
    staff, departments, catalog = tables(spark, root, *STATIC_TABLES)
    dims = aggregates.materialized_staff_dimension(staff, departments)
    return stream_table(spark, root, "activity_log"), (dims, catalog)


def hourly_department_complexity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Department complexity per event hour, maintained continuously."""
    activity, (dims, catalog) = _activity_stream(spark, root)
    agg = aggregates.hourly_department_complexity(activity, dims, catalog)
    path = scratch_path(spark, "hourly_department_complexity")
    run_to_end(write_changelog(agg, path, f"{path}_checkpoint"))
    return latest_view(spark, path, ["window_start", "department_name"]).select(
        "window_start", "window_end", "department_name", "total_complexity")


def hourly_work_minutes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Work minutes per employee per event hour, maintained continuously."""
    activity, (dims, catalog) = _activity_stream(spark, root)
    agg = aggregates.hourly_work_minutes(activity, dims, catalog)
    path = scratch_path(spark, "hourly_work_minutes")
    run_to_end(write_changelog(agg, path, f"{path}_checkpoint"))
    return latest_view(spark, path, ["window_start", "employees_id"]).select(
        "window_start", "window_end", "employees_id", "total_minutes")


def watermarked_hourly_stats(spark: SparkSession, root: str, delay: str = "2 hours") -> DataFrame:
    """Hourly department complexity behind an event-time watermark: closed windows only."""
    activity, (dims, catalog) = _activity_stream(spark, root)
    agg = aggregates.watermarked_hourly_complexity(activity, dims, catalog, delay)
    path = scratch_path(spark, "watermarked_hourly_stats")
    run_to_end(topics.start_file_sink(agg, path, f"{path}_checkpoint"))
    return spark.read.schema(agg.schema).parquet(path)


def streaming_dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records with redeliveries dropped, maintained as the topic is read."""
    records = _records(spark, root, None)
    firsts = topics.streaming_first_delivery(records)
    path = scratch_path(spark, "first_deliveries")
    run_to_end(write_changelog(firsts, path, f"{path}_checkpoint"))
    return latest_view(spark, path, ["topic", "msg_key", "payload"]).select(
        "msg_key", "topic", "kafka_partition", "kafka_offset", "published_at", "payload")


def activity_sessions_stream(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Per employee activity sessions, maintained continuously as activity lands."""
    configure(spark)
    activity = stream_table(spark, root, "activity_log")
    path = scratch_path(spark, "activity_sessions")
    run_to_end(sessions.start_sessions(activity, path, f"{path}_checkpoint", gap_minutes))
    return sessions.current_sessions(spark, path)


def stream_report_to_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Detail and both aggregates published from the activity stream batch by batch; detail read back."""
    activity, (dims, catalog) = _activity_stream(spark, root)
    sink = IndexSink("files", scratch_path(spark, "stream_indexes"))
    query = (activity.writeStream.option("checkpointLocation", f"{sink.root}_checkpoint")
             .foreachBatch(report_batch_writer(dims, catalog, sink))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_index(spark, DETAIL_INDEX, sink, ENRICHED).select(*ENRICHED_COLUMNS)


def staff_whereabouts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Where each employee was last seen and whether they have left, maintained as activity lands."""
    configure(spark)
    path = scratch_path(spark, "whereabouts")
    run_to_end(write_changelog(aggregates.latest_whereabouts(stream_table(spark, root, "activity_log")), path, f"{path}_checkpoint"))
    return latest_view(spark, path, ["employees_id"]).select("employees_id", "seen_at", "action", "location", "has_left")


def ingest_avro_topics(spark: SparkSession, root: str) -> DataFrame:
    """Both topics ingested from Avro values into raw tables; one row per message, read back."""
    configure(spark)
    path = scratch_path(spark, "avro_topics")
    run_to_end(avro_values.start_avro_ingest(stream_avro_messages(spark, Transport("files", root)), path, f"{path}_checkpoint"))
    return spark.read.schema(avro_values.DECODED).parquet(f"{path}/messages").drop("value", "batch_id")


def redrive_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that the Avro ingest rejected, and the records recovered from them into the raw tables."""
    configure(spark)
    path = scratch_path(spark, "avro_redrive")
    run_to_end(avro_values.start_avro_ingest(stream_avro_messages(spark, Transport("files", root)), path, f"{path}_checkpoint"))
    return avro_values.redrive_rejected(spark, path)
