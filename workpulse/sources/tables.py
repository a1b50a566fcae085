"""Read the project's Parquet tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; known tables are read under their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_catalog_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table registered in the session catalog, pruned to ``columns``."""
    df = spark.table(name)
    return df.select(*columns) if columns else df
