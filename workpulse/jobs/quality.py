"""Data-quality jobs over the raw and curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.jobs._io import tables
from workpulse.operators import quality as ops
from workpulse.operators.multiset import multiset_excess
from workpulse.plans.refresh import conform_activity as _conform


def activity_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row data-quality report over raw activity."""
    activity, staff, catalog = tables(spark, root, "activity_log", "staff", "action_catalog")
    return ops.activity_quality_summary(activity, staff, catalog)


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of events of unknown employees and staff of unknown departments."""
    activity, staff, departments = tables(spark, root, "activity_log", "staff", "departments")
    return ops.orphan_reference_report(activity, staff, departments)


def unknown_action_report(spark: SparkSession, root: str) -> DataFrame:
    """Unlisted action texts with counts and the catalog action they probably mean."""
    activity, catalog = tables(spark, root, "activity_log", "action_catalog")
    return ops.unknown_action_report(activity, catalog)


def action_location_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Events in a location where their action cannot happen."""
    activity, catalog = tables(spark, root, "activity_log", "action_catalog")
    return ops.action_location_mismatch(activity, catalog)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Event counts by whole days between event start and landing."""
    (activity,) = tables(spark, root, "activity_log")
    return ops.late_arrival_profile(activity)


def curated_missing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw activity rows the curated table lacks, with how many copies are missing."""
    activity, curated = tables(spark, root, "activity_log", "curated_activity")
    return multiset_excess(_conform(activity), curated, count_col="missing")
