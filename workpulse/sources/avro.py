"""Import Avro records as typed columns under a fixed record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.schemas import ACTIVITY_AVRO_SCHEMA, ACTIVITY_EVENT, EVENT_COLUMNS
from workpulse.sinks.avro import read_avro


def import_activity_avro(spark: SparkSession, path: str) -> DataFrame:
    """Activity records from Avro files, typed as the activity record schema says."""
    return read_avro(spark, path, ACTIVITY_AVRO_SCHEMA, ACTIVITY_EVENT).select(*EVENT_COLUMNS)
