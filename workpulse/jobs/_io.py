"""Shared plumbing of the job functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.session import configure
from workpulse.sources.tables import read_table


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Configure the session and read the named tables from ``root``."""
    configure(spark)
    return [read_table(spark, root, name) for name in names]
