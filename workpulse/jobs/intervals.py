"""Interval jobs: concurrency, overlaps, busy periods, shifts and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.jobs._io import tables
from workpulse.operators import intervals as ops


def peak_concurrency_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Largest number of simultaneous activities per location and UTC day."""
    (activity,) = tables(spark, root, "activity_log")
    return ops.peak_concurrency(activity)


def overlapping_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: usable events and pairs of them that overlap in time."""
    (activity,) = tables(spark, root, "activity_log")
    return ops.overlapping_pairs(activity)


def merged_busy_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: maximal busy periods from overlapping or touching intervals."""
    (activity,) = tables(spark, root, "activity_log")
    return ops.merge_busy_intervals(activity)


def shift_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Each arrival paired with the employee's next departure, and the shift length."""
    (activity,) = tables(spark, root, "activity_log")
    return ops.shift_lengths(activity)


def activity_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Per employee activity sessions with an inactivity gap, over the whole table."""
    (activity,) = tables(spark, root, "activity_log")
    return ops.sessionize(activity, gap_minutes)


def department_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Largest number of simultaneous activities per department and UTC day, for staffing."""
    from workpulse.operators.staff import attach_department

    activity, staff, departments = tables(spark, root, "activity_log", "staff", "departments")
    located = attach_department(activity.select("employees_id", "start_date", "end_date"), staff, departments)
    return ops.peak_concurrency(located, group_col="department_name").select("department_name", "day", "peak")


def session_length_profile(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions, events and session minutes per department, to spot fragmented working patterns.

    Sessions are those of ``activity_sessions`` (30-minute gap); each is
    attributed to the department of its employee's current record, and its
    length is counted in whole minutes (rounded down).  The department join
    runs on sessions, which are far fewer than events.
    """
    from pyspark.sql import functions as F

    from workpulse.operators.staff import current_department, staff_departments

    activity, staff, departments = tables(spark, root, "activity_log", "staff", "departments")
    spans = ops.sessionize(activity, gap_minutes)
    dims = staff_departments(current_department(staff), departments)
    minutes = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000))
    return (spans.join(dims, "employees_id", "inner")
            .groupBy("department_name")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("events").cast("bigint").alias("events"),
                 F.sum(minutes).cast("bigint").alias("total_session_minutes"),
                 F.max(minutes).cast("bigint").alias("longest_session_minutes")))


def room_flow(spark: SparkSession, root: str) -> DataFrame:
    """Moves from one room to another per UTC day, and how many employees made them."""
    from workpulse.operators import movement

    (activity,) = tables(spark, root, "activity_log")
    return movement.room_flow(activity)


def department_contact_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours that staff of each two departments spend in the same room at the same time."""
    from workpulse.operators.staff import attach_department

    activity, staff, departments = tables(spark, root, "activity_log", "staff", "departments")
    located = attach_department(activity.select("employees_id", "location", "start_date", "end_date"), staff, departments)
    return ops.contact_hours(located, [row["name"] for row in departments.select("name").distinct().collect()])
