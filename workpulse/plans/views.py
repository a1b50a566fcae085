"""Analyst SQL over activity registered under fixed view names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.plans.enrich import enrich

RAW_VIEW = "activity_logs"
ENRICHED_VIEW = "employees_activity"


def register_views(**frames: DataFrame) -> None:
    """Register each DataFrame as a temporary view under its keyword name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def register_activity_views(activity: DataFrame, staff: DataFrame, departments: DataFrame,
                            catalog: DataFrame) -> None:
    """Raw activity as ``activity_logs`` and its enrichment as ``employees_activity``."""
    register_views(**{RAW_VIEW: activity, ENRICHED_VIEW: enrich(activity, staff, departments, catalog)})


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run an analyst's query against the registered views (planned by Catalyst)."""
    return spark.sql(query)
