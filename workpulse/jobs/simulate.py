"""Synthetic data jobs, sized like the lake they are pointed at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.jobs import DEFAULT_AS_OF
from workpulse.jobs._io import tables
from workpulse.operators.synthetic import generate_activity, generate_staff

DEFAULT_SEED = 42


def simulate_staff(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF,
                   departments: list[str] | None = None) -> DataFrame:
    """``n`` synthetic staff records, by default as many as the raw staff table holds."""
    known, titles, staff = tables(spark, root, "departments", "job_titles", "staff")
    return generate_staff(known, titles, staff.count() if n is None else n, seed, as_of, departments)


def simulate_activity(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``n`` synthetic activity events for the given staff, by default as many as the raw table holds."""
    staff, catalog, activity = tables(spark, root, "staff", "action_catalog", "activity_log")
    return generate_activity(staff, catalog, activity.count() if n is None else n, seed, as_of)
