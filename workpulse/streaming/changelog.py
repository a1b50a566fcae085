"""Continuously maintained aggregates stored as an append-only changelog.

A streaming aggregate in update mode emits, per micro-batch, the keys whose
value changed.  ``write_changelog`` appends those rows tagged with the batch
id into a folder partitioned by batch; a rerun of a batch after a failure
overwrites its own partition, so the log is idempotent.  ``latest_view``
reads the current value of every key: the row of its highest batch.  No
event is dropped for lateness, so no watermark is needed, and no result
passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch's rows under ``batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        (rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").partitionBy(BATCH_COLUMN)
         .option("partitionOverwriteMode", "dynamic").parquet(path))

    return write


def write_changelog(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                    transform=None, trigger: dict | None = None) -> StreamingQuery:
    """Start a query appending the stream's per-batch output to a changelog."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(path, transform)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _read_log(spark: SparkSession, path: str, schema, base: str | None, since_batch: int | None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    log = reader.parquet(path)
    if base is None:
        return log
    # Batches up to ``since_batch`` are summarized in the base: prune their folders.
    newer = log.where(F.col(BATCH_COLUMN) > F.lit(int(since_batch)))
    compacted = (spark.read.schema(schema) if schema is not None else spark.read).parquet(base)
    return compacted.unionByName(newer.select(*compacted.columns))


def latest_view(spark: SparkSession, path: str, keys: list[str], schema=None, base: str | None = None,
                since_batch: int | None = None) -> DataFrame:
    """The latest row per key across all batches of a changelog.

    With ``base`` and ``since_batch`` (from ``compact_changelog``) only the
    compacted base and the batches after it are read.
    """
    log = _read_log(spark, path, schema, base, since_batch)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, path: str, keys: list[str], dest: str, schema=None,
                      base: str | None = None, since_batch: int | None = None) -> int:
    """Write the latest row per key (with its batch id) to the new location ``dest``.

    Returns the highest batch id summarized; pass ``dest`` and that id to
    ``latest_view`` so later reads skip the older batch folders.  The log
    itself is left as it is.
    """
    log = _read_log(spark, path, schema, base, since_batch)
    values = [c for c in log.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    current = log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    current.write.mode("errorifexists").parquet(dest)
    top = spark.read.parquet(dest).agg(F.max(BATCH_COLUMN)).first()[0]
    return -1 if top is None else int(top)


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, then raise its error if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
