"""Staff jobs: current records, history, headcount and reference checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from workpulse.jobs import DEFAULT_AS_OF, DEFAULT_HOURS
from workpulse.jobs._io import tables
from workpulse.operators import staff as ops
from workpulse.operators.windows import trailing_window
from workpulse.plans.refresh import create_current_staff_table, upsert_current_staff_table
from workpulse.session import scratch_path


def current_staff(spark: SparkSession, root: str) -> DataFrame:
    """Current record per employee id."""
    (staff,) = tables(spark, root, "staff")
    return ops.current_staff(staff)


def staff_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version history per employee id with validity ranges."""
    (staff,) = tables(spark, root, "staff")
    return ops.staff_history_versions(staff)


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Current employees per department, including empty and unknown ones."""
    staff, departments = tables(spark, root, "staff", "departments")
    return ops.department_headcount(staff, departments)


def title_department_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Current employees whose title is not one their department gives."""
    staff, departments, titles = tables(spark, root, "staff", "departments", "job_titles")
    return ops.title_department_mismatch(staff, departments, titles)


def idle_staff(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """Current employees with no activity in the trailing window."""
    staff, activity = tables(spark, root, "staff", "activity_log")
    return ops.idle_staff(staff, trailing_window(activity, as_of, hours))


def upsert_current_staff(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """Current-staff table after merging the window's newly landed staff records.

    The table starts as the current records of curated staff, created as a
    catalog table under the session's checkpoint folder, and is merged in
    place.
    """
    curated, staff = tables(spark, root, "curated_staff", "staff")
    table = f"current_staff_{uuid.uuid4().hex[:12]}"
    create_current_staff_table(curated, table, scratch_path(spark, "current_staff"), buckets=16)
    source = trailing_window(staff, as_of, hours, time_col="created_at")
    return upsert_current_staff_table(source, table)


def read_departments(spark: SparkSession, root: str) -> DataFrame:
    """The department dimension as id and display name."""
    (departments,) = tables(spark, root, "departments")
    return ops.department_names(departments)


