"""Publishing jobs: indexes, topics and Avro exports.

Each job writes under a fresh folder in the session's checkpoint directory
(standing in for the index cluster, broker or export bucket) and returns
what it reads back from there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from workpulse.jobs import DEFAULT_AS_OF, DEFAULT_HOURS
from workpulse.jobs._io import tables
from workpulse.operators.taxonomy import AS_WRITTEN, DEFAULT
from workpulse.operators.windows import trailing_window
from workpulse.plans.enrich import enrich
from workpulse.plans.report import DETAIL_INDEX, activity_report, publish_report
from workpulse.schemas import (ACTIVITY_AVRO_SCHEMA, ACTIVITY_EVENT, ENRICHED_COLUMNS, EVENT_COLUMNS,
                               STAFF_AVRO_SCHEMA, STAFF_COLUMNS)
from workpulse.session import scratch_path
from workpulse.sinks.avro import export_avro, read_avro
from workpulse.sinks.index import IndexSink, read_index, write_index
from workpulse.sinks.topics import Transport, publish_topic, read_published

log = logging.getLogger(__name__)

ENRICH_TABLES = ("activity_log", "staff", "departments", "action_catalog")


def index_enriched_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """Enriched window rows written as documents to an index, read back."""
    activity, staff, departments, catalog = tables(spark, root, *ENRICH_TABLES)
    detail = enrich(trailing_window(activity, as_of, hours), staff, departments, catalog)
    sink = IndexSink("files", scratch_path(spark, "indexes"))
    write_index(detail, DETAIL_INDEX, sink)
    return read_index(spark, DETAIL_INDEX, sink, detail.schema).select(*ENRICHED_COLUMNS)


def _publish(spark: SparkSession, root: str, as_of, hours, profile: str) -> DataFrame:
    activity, staff, departments, catalog = tables(spark, root, *ENRICH_TABLES)
    report = activity_report(activity, staff, departments, catalog, as_of, hours, profile)
    sink = IndexSink("files", scratch_path(spark, "indexes"))
    publish_report(report, sink)
    return read_index(spark, DETAIL_INDEX, sink, report.detail.schema).select(*ENRICHED_COLUMNS)


def publish_activity_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """The analysis job: window detail and both aggregates published; detail read back."""
    return _publish(spark, root, as_of, hours, DEFAULT)


def publish_activity_report_as_written(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                       hours=DEFAULT_HOURS) -> DataFrame:
    """The analysis job as originally written, published; detail read back."""
    return _publish(spark, root, as_of, hours, AS_WRITTEN)


def export_activity_avro(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows exported as Avro under the activity record schema, read back."""
    (activity,) = tables(spark, root, "activity_log")
    path = scratch_path(spark, "avro_activity")
    counts = export_avro(activity, path, ACTIVITY_AVRO_SCHEMA, EVENT_COLUMNS)
    log.warning("activity export: %(written)d rows written, %(rejected)d rejected", counts)
    return read_avro(spark, path, ACTIVITY_AVRO_SCHEMA, ACTIVITY_EVENT).select(*EVENT_COLUMNS)


def publish_activity_topic(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows published as keyed records to the activity topic, read back."""
    (activity,) = tables(spark, root, "activity_log")
    transport = Transport("files", scratch_path(spark, "topics"))
    counts = publish_topic(activity, "employees_activity", transport, ACTIVITY_AVRO_SCHEMA, EVENT_COLUMNS)
    log.warning("topic employees_activity: %(sent)d records sent, %(rejected)d rejected", counts)
    return read_published(spark, "employees_activity", transport, ACTIVITY_AVRO_SCHEMA, EVENT_COLUMNS)


def publish_staff_topic(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows published as keyed records to the staff topic, read back."""
    (staff,) = tables(spark, root, "staff")
    transport = Transport("files", scratch_path(spark, "topics"))
    counts = publish_topic(staff, "employees", transport, STAFF_AVRO_SCHEMA, STAFF_COLUMNS)
    log.warning("topic employees: %(sent)d records sent, %(rejected)d rejected", counts)
    return read_published(spark, "employees", transport, STAFF_AVRO_SCHEMA, STAFF_COLUMNS)
