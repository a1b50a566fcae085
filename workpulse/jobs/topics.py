"""Topic jobs: decode, validate, deduplicate and audit raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.functions.records import ACTIVITY_RECORD, STAFF_RECORD, split_valid, validate_messages
from workpulse.jobs._io import tables
from workpulse.operators import messages as ops


def decode_activity_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid activity topic records as typed activity columns."""
    (messages,) = tables(spark, root, "activity_messages")
    valid, _ = split_valid(messages, ACTIVITY_RECORD)
    return valid


def split_valid_activity_messages(spark: SparkSession, root: str) -> DataFrame:
    """Validation outcome and reason for every activity topic record."""
    (messages,) = tables(spark, root, "activity_messages")
    return validate_messages(messages, ACTIVITY_RECORD).select("kafka_partition", "kafka_offset", "valid", "reason")


def split_valid_staff_messages(spark: SparkSession, root: str) -> DataFrame:
    """Validation outcome and reason for every staff topic record."""
    (messages,) = tables(spark, root, "activity_messages")
    return validate_messages(messages, STAFF_RECORD).select("kafka_partition", "kafka_offset", "valid", "reason")


def dedupe_redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """One record per (topic, key, payload): the first delivery."""
    (messages,) = tables(spark, root, "activity_messages")
    return ops.first_delivery(messages)


def topic_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: counts, offset range, gaps, distinct keys and redeliveries."""
    (messages,) = tables(spark, root, "activity_messages")
    return ops.topic_offset_audit(messages)


