"""Enrichment of activity events with taxonomy, duration and department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.functions.time import duration_minutes
from workpulse.operators.staff import current_department, join_busy_staff, join_staff, staff_departments
from workpulse.operators.taxonomy import AS_WRITTEN, DEFAULT, activity_taxonomy, classify
from workpulse.schemas import ENRICHED_COLUMNS


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` as the reports count it."""
    return df.withColumn("duration_minutes", duration_minutes(F.col("start_date"), F.col("end_date")))


def staff_dimension(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """``(employees_id, department_id, department_name)`` of every current employee
    whose current department exists."""
    return staff_departments(current_department(staff), departments)


def enrich_events(activity: DataFrame, dims: DataFrame, catalog: DataFrame, profile: str = DEFAULT, join=join_staff) -> DataFrame:
    """Enrich events against a prepared staff dimension (see ``staff_dimension``)."""
    how = "inner" if profile == AS_WRITTEN else "left"
    if profile not in (DEFAULT, AS_WRITTEN):
        raise ValueError(f"unknown profile {profile!r}")
    events = activity.select("employees_id", "action", "location", "start_date", "end_date")
    joined = join(events, dims)
    classified = classify(joined, activity_taxonomy(catalog, profile), how)
    return with_duration(classified).select(*ENRICHED_COLUMNS)


def event_department_dimension(activity: DataFrame, departments: DataFrame) -> DataFrame:
    """Events that already carry ``department_id``, with the department name attached.

    For inputs where each event names its department, so no staff lookup is
    needed; events of unknown departments are dropped.
    """
    names = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department_name"))
    return activity.join(F.broadcast(names), "department_id", "inner")


def enrich(activity: DataFrame, staff: DataFrame, departments: DataFrame, catalog: DataFrame,
           profile: str = DEFAULT, event_department: bool = False) -> DataFrame:
    """Enrich events with department, category, complexity and duration.

    Plan shape: the staff dimension (latest record per id, inner-joined to the
    broadcast department table) is joined once to the events on
    ``employees_id``; the taxonomy is broadcast.  Only the event columns the
    output needs are read from the scan.  ``profile='as_written'`` keeps only
    the seven actions the original job loaded and drops unmatched events.
    With ``event_department`` the events' own ``department_id`` is used and
    staff is not read.
    """
    if event_department:
        if profile not in (DEFAULT, AS_WRITTEN):
            raise ValueError(f"unknown profile {profile!r}")
        how = "inner" if profile == AS_WRITTEN else "left"
        events = activity.select("employees_id", "action", "location", "start_date", "end_date", "department_id")
        located = event_department_dimension(events, departments)
        classified = classify(located, activity_taxonomy(catalog, profile), how)
        return with_duration(classified).select(*ENRICHED_COLUMNS)
    return enrich_events(activity, staff_dimension(staff, departments), catalog, profile, join_busy_staff)
