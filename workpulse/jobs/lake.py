"""Lake jobs: conform, partition values, repair, refresh, backfill, bootstrap, layout.

The given curated tables are inputs and are never modified.  Jobs that add
rows to a curated table read the given table as its earlier, read-only part
and append to a new location under the session's checkpoint folder, then
return the rows appended; nothing is copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.functions.time import repair_millis_as_micros, time_partition_values as _partition_values
from workpulse.jobs import BOOTSTRAP_AS_OF, BOOTSTRAP_HOURS, DEFAULT_AS_OF, DEFAULT_HOURS
from workpulse.jobs._io import tables
from workpulse.plans import layout as layout_plan
from workpulse.plans import refresh as plan
from workpulse.plans.history import ACTIVITY_HISTORY, write_activity_history
from workpulse.schemas import CURATED_ACTIVITY_COLUMNS
from workpulse.session import scratch_path
from workpulse.sources.lake import scan_days
from workpulse.sources.tables import table_path

BACKFILL_FIRST_DAY = "2024-03-20"
BACKFILL_LAST_DAY = "2024-03-28"
SCAN_FIRST_DAY = "2024-03-20"
SCAN_LAST_DAY = "2024-03-22"


def stage_curated_activity(spark: SparkSession, root: str) -> str:
    """Store curated activity in a new location foldered by event day (for layout statistics)."""
    (curated,) = tables(spark, root, "curated_activity")
    path = scratch_path(spark, "curated_activity")
    plan.append_activity(curated, path)
    return path


def conform_activity(spark: SparkSession, root: str) -> DataFrame:
    """Raw activity projected onto the curated columns and types."""
    (activity,) = tables(spark, root, "activity_log")
    return plan.conform_activity(activity)


def time_partition_values(spark: SparkSession, root: str) -> DataFrame:
    """UTC year, month and day folder values of each event's start."""
    (activity,) = tables(spark, root, "activity_log")
    values = _partition_values(F.col("start_date"), "day")
    return activity.select("id", "employees_id", "start_date", *[c.alias(k) for k, c in values.items()])


def repair_epoch_units(spark: SparkSession, root: str, cutoff: str = "1971-01-01 00:00:00") -> DataFrame:
    """Events with millisecond values mislabelled as microseconds repaired."""
    (activity,) = tables(spark, root, "activity_log")
    start = repair_millis_as_micros(F.col("start_date"), cutoff)
    end = repair_millis_as_micros(F.col("end_date"), cutoff)
    changed = (~start.eqNullSafe(F.col("start_date"))) | (~end.eqNullSafe(F.col("end_date")))
    return activity.select("id", "employees_id", "action", "location", start.alias("start_date"),
                           end.alias("end_date"), changed.alias("repaired"))


def refresh_curated_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                             hours=DEFAULT_HOURS) -> DataFrame:
    """Replay-safe promotion of the window's raw activity; returns appended rows."""
    (activity,) = tables(spark, root, "activity_log")
    return plan.refresh_activity(activity, scratch_path(spark, "curated_activity"), as_of, hours,
                                 [table_path(root, "curated_activity")])


def refresh_curated_staff(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """Replay-safe promotion of the window's raw staff records; returns appended rows."""
    (staff,) = tables(spark, root, "staff")
    return plan.refresh_staff(staff, scratch_path(spark, "curated_staff"), as_of, hours,
                              [table_path(root, "curated_staff")])


def refresh_curated_activity_as_written(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                        hours=DEFAULT_HOURS) -> DataFrame:
    """The original blind append of every row started since as_of - hours."""
    (activity,) = tables(spark, root, "activity_log")
    return plan.blind_append_activity(activity, scratch_path(spark, "curated_activity"), as_of, hours)


def lake_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """The hourly lake refresh of both curated tables; rows appended per table."""
    staff, activity = tables(spark, root, "staff", "activity_log")
    paths = plan.LakePaths(scratch_path(spark, "curated_staff"), scratch_path(spark, "curated_activity"),
                           (table_path(root, "curated_staff"),), (table_path(root, "curated_activity"),))
    return plan.refresh_lake(staff, activity, paths, as_of, hours)


def backfill_curated_activity(spark: SparkSession, root: str, first_day=BACKFILL_FIRST_DAY,
                              last_day=BACKFILL_LAST_DAY) -> DataFrame:
    """Promote late or missed activity of a range of event days; returns appended rows."""
    (activity,) = tables(spark, root, "activity_log")
    return plan.backfill_activity(activity, scratch_path(spark, "curated_activity"), first_day, last_day,
                                  [table_path(root, "curated_activity")])


def _fresh_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def bootstrap_curated_activity(spark: SparkSession, root: str, as_of=BOOTSTRAP_AS_OF,
                               hours=BOOTSTRAP_HOURS) -> DataFrame:
    """Create a curated activity table from the first window when it is absent."""
    (activity,) = tables(spark, root, "activity_log")
    location = scratch_path(spark, "bootstrap_activity")
    return plan.bootstrap_curated_activity(activity, _fresh_table_name("curated_activity"), as_of, hours, location)


def bootstrap_curated_staff(spark: SparkSession, root: str, as_of=BOOTSTRAP_AS_OF,
                            hours=BOOTSTRAP_HOURS) -> DataFrame:
    """Create a curated staff table from the first window when it is absent."""
    (staff,) = tables(spark, root, "staff")
    location = scratch_path(spark, "bootstrap_staff")
    return plan.bootstrap_curated_staff(staff, _fresh_table_name("curated_staff"), as_of, hours, location)


def scan_activity_days(spark: SparkSession, root: str, first_day=SCAN_FIRST_DAY,
                       last_day=SCAN_LAST_DAY) -> DataFrame:
    """Curated activity of a range of event days, reading only those days."""
    tables(spark, root)
    return scan_days(spark, table_path(root, "curated_activity"), first_day, last_day).select(
        *CURATED_ACTIVITY_COLUMNS)


def rewrite_activity_layout(spark: SparkSession, root: str, codec: str = "zstd") -> DataFrame:
    """Curated activity rewritten by day, sorted by employee and start; read back."""
    (curated,) = tables(spark, root, "curated_activity")
    dest = scratch_path(spark, "curated_activity_layout")
    layout_plan.rewrite_layout(curated, dest, codec=codec)
    return plan.read_curated_activity(spark, dest).select(*CURATED_ACTIVITY_COLUMNS)


def layout_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and bytes per event day of curated activity stored by day."""
    path = stage_curated_activity(spark, root)
    return layout_plan.layout_stats(spark, path)


def build_activity_history(spark: SparkSession, root: str) -> DataFrame:
    """Activity with the department each employee belonged to when the event began, stored by event day; read back."""
    path = scratch_path(spark, "activity_history")
    write_activity_history(*tables(spark, root, "activity_log", "staff", "departments"), path)
    return spark.read.schema(ACTIVITY_HISTORY).parquet(path).select(*ACTIVITY_HISTORY.names)
