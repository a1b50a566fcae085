"""Rewrite a stored table's physical layout and measure layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


ROWS_PER_FILE = 2_000_000
CLUSTER_BITS = 5


def interleaved(df: DataFrame, columns, bits: int = CLUSTER_BITS) -> Column:
    """A sort key under which rows near each other in all ``columns`` stay near each other.

    Each column is cut into 2^bits ranges of about equally many rows, and the
    bits of the ranges' numbers are dealt out in turn.
    """
    shares = [part / 2**bits for part in range(1, 2**bits)]
    numbers = [F.col(c).cast("double") for c in columns]
    borders = df.select(*[F.percentile_approx(number, shares).alias(c) for c, number in zip(columns, numbers)]).first()
    key = F.lit(0)
    for at, (column, number) in enumerate(zip(columns, numbers)):
        limits = F.lit(sorted(set(borders[column] or [])) or [0.0])
        part = F.size(F.filter(limits, lambda limit: limit < number))
        for bit in range(bits):
            key = key + F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), bit * len(columns) + at)
    return key


def rewrite_layout(df: DataFrame, dest: str, partition_by=("start_date_day",),
                   sort_by=("employees_id", "start_date"), codec: str = "zstd",
                   fmt: str = "parquet", max_records_per_file: int = 0,
                   cluster_by=(), rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` to a new location with a new partitioning, order and codec.

    Rows are range-partitioned on the partition and sort columns together, one
    task for every ``rows_per_file`` rows, so each task writes a contiguous,
    balanced slice: a large day or a hot employee is spread over several tasks
    instead of landing in one, and each task's files come out sorted.  Files
    sorted by employee cannot be skipped by time; with ``cluster_by`` the
    order serves filters on any of its columns.  ``dest`` must be a new
    location: the file sink of a streaming landing tracks its own files and
    must not be rewritten in place.
    """
    columns = df.columns
    if cluster_by:
        df, sort_by = df.withColumn("_near", interleaved(df, cluster_by)), ("_near", *cluster_by)
    keys = [*partition_by, *sort_by]
    tasks = -(-df.count() // rows_per_file) or 1
    ordered = df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).select(*columns)
    writer = ordered.write.format(fmt).mode("errorifexists").option("compression", codec)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(dest)


def layout_stats(spark: SparkSession, path: str, partition_col: str = "start_date_day",
                 fmt: str = "parquet") -> DataFrame:
    """Files, rows and bytes per partition of the table stored at ``path``.

    Uses the file metadata column, so the data columns are not decoded: the
    scan reads only the partition value and per-file row counts.
    """
    files = (spark.read.format(fmt).load(path)
             .select(partition_col, F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("size"))
             .groupBy(partition_col, "file")
             .agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")))
    return files.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("size").cast("bigint").alias("bytes"),
    )
