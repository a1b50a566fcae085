"""Data-quality checks over the raw tables.

Each check is one aggregate or one semi/anti join; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.schemas import ACTIVITY_LOG, EVENT_COLUMNS
from workpulse.operators.staff import current_department

UNIT_SUSPECT_BEFORE = "1971-01-01 00:00:00"


def activity_quality_summary(activity: DataFrame, staff: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-row quality report over raw activity.

    Rows are first collapsed to distinct rows with their multiplicity, which
    gives the duplicate count and shrinks the input of every later step.  The
    action check is a broadcast lookup against the fixed catalog; the employee
    check runs on per-employee totals, so a hot employee is one row in that
    join.  The two one-row results are combined at the end.
    """
    cols = ACTIVITY_LOG.fieldNames()
    rows = activity.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    known = catalog.select(F.col("action").alias("_known")).distinct()
    flagged = rows.join(F.broadcast(known), F.col("action") == F.col("_known"), "left")
    n = F.col("_n")

    def copies(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    counts = flagged.agg(
        F.sum(n).cast("bigint").alias("row_count"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        copies(F.col("location").isNull()).alias("null_location"),
        copies(F.col("end_date").isNull()).alias("null_end_date"),
        copies(F.col("end_date") < F.col("start_date")).alias("negative_duration"),
        copies(F.col("start_date") < F.to_timestamp(F.lit(UNIT_SUSPECT_BEFORE))).alias("unit_suspect"),
        copies(F.col("_known").isNull()).alias("unknown_action"),
    )
    unknown_employee = _events_of_unknown_employees(activity, staff).withColumnRenamed("rows", "unknown_employee")
    return counts.crossJoin(unknown_employee).select(
        "row_count", "duplicate_rows", "null_location", "null_end_date", "negative_duration",
        "unit_suspect", "unknown_action", "unknown_employee",
    )


def _events_of_unknown_employees(activity: DataFrame, staff: DataFrame) -> DataFrame:
    """One row, ``rows``: events whose employee id has no staff record.

    Events are pre-aggregated per employee before the anti join, so a hot
    employee costs one row in the shuffle, not its events.
    """
    per_employee = activity.groupBy("employees_id").agg(F.count(F.lit(1)).alias("_n"))
    staff_ids = staff.select(F.col("id").alias("employees_id"), F.lit(True).alias("_known")).distinct()
    # A left join and a null test rather than an anti join, which the
    # optimizer would push below the aggregate onto the raw events.
    return (per_employee.join(staff_ids, "employees_id", "left").where(F.col("_known").isNull())
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows")))


def orphan_reference_report(activity: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Counts of events of unknown employees and current staff of unknown departments."""
    unknown_employee = _events_of_unknown_employees(activity, staff).select(
        F.lit("activity_unknown_employee").alias("check"), "rows")
    dept_ids = departments.select(F.col("id").alias("department_id"))
    unknown_department = (current_department(staff).select("department_id")
                          .join(F.broadcast(dept_ids), "department_id", "left_anti")
                          .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                          .select(F.lit("staff_unknown_department").alias("check"), "rows"))
    return unknown_employee.unionByName(unknown_department)


def unknown_action_report(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unlisted action texts with counts, time range and the catalog action meant.

    The suggestion compares trimmed, case-folded text against the catalog,
    which is a fixed vocabulary and broadcast.
    """
    known = catalog.select("action")
    unknown = activity.join(F.broadcast(known), "action", "left_anti")
    per_text = unknown.groupBy("action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("employees_id").alias("employees"),
        F.min("start_date").alias("first_seen"),
        F.max("start_date").alias("last_seen"),
    )
    folded = catalog.select(F.lower("action").alias("_folded"), F.col("action").alias("suggestion"))
    return (per_text.join(F.broadcast(folded), F.lower(F.trim(F.col("action"))) == F.col("_folded"), "left")
            .select("action", "events", "employees", "first_seen", "last_seen", "suggestion"))


def action_location_mismatch(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Known-action events in a location where that action cannot happen."""
    places = catalog.select(F.col("action").alias("_action"), F.col("locations").alias("_locations"))
    joined = activity.join(F.broadcast(places), F.col("action") == F.col("_action"), "inner")
    return (joined.where(F.col("location").isNotNull()
                         & ~F.coalesce(F.array_contains("_locations", F.col("location")), F.lit(False)))
            .select(*EVENT_COLUMNS))


def late_arrival_profile(activity: DataFrame) -> DataFrame:
    """Events by whole days between event start and landing, with shares.

    The share divides by the total over the per-lag result, so the events are
    aggregated once.
    """
    lag_seconds = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("start_date"))
    lag_days = F.floor(lag_seconds / F.lit(86_400_000_000)).cast("bigint")
    per_lag = activity.groupBy(lag_days.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("employees_id").alias("employees"))
    # One row per distinct lag: bounded by the time span of the data.
    total = F.sum("events").over(Window.partitionBy())
    return per_lag.select("lag_days", "events", "employees", (F.col("events") / total).cast("double").alias("share"))
