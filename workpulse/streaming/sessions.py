"""Continuously maintained activity sessions.

Sessions are kept in parts, cut at UTC midnights.  An event changes only the
parts of the days it covers, so a micro-batch reads and writes those days of
its employees, however long their history is.  Each batch merges its events
with these parts, using the same distributed interval merge as the batch job,
and files the result under day and batch; the latest batch of an employee's
day counts.  Reading joins the parts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.functions.time import utc_day
from workpulse.operators.intervals import merge_spans
from workpulse.streaming.changelog import BATCH_COLUMN

SESSION_PARTS = T.StructType([
    T.StructField("employees_id", T.LongType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("reach", T.TimestampType()),
    T.StructField("weight", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])
FOLDERS = ("day", BATCH_COLUMN)


def _session_parts(spark: SparkSession, path: str, before_batch: int | None = None, base: str | None = None,
                   since_batch: int | None = None, days=None) -> DataFrame:
    log = spark.read.schema(SESSION_PARTS).parquet(path)
    if base is not None:
        log = (log.where(F.col(BATCH_COLUMN) > F.lit(int(since_batch)))
               .unionByName(spark.read.schema(SESSION_PARTS).parquet(base)))
    if before_batch is not None:
        log = log.where(F.col(BATCH_COLUMN) < before_batch)
    if days is not None:
        log = log.where(F.col("day").isin(days))
    latest = log.groupBy("employees_id", "day").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return log.join(latest, ["employees_id", *FOLDERS], "left_semi")


def current_sessions(spark: SparkSession, path: str, before_batch: int | None = None, base: str | None = None,
                     since_batch: int | None = None) -> DataFrame:
    """All sessions after the latest batch.

    With ``base`` and ``since_batch`` (from ``compact_sessions``) only the
    compacted base and later batches are read.
    """
    parts = _session_parts(spark, path, before_batch, base, since_batch)
    return merge_spans(parts, ["employees_id"], touching_merges=False).select(
        "employees_id", F.col("span_start").alias("session_start"), F.col("span_end").alias("session_end"), F.col("weight").alias("events"))


def compact_sessions(spark: SparkSession, path: str, dest: str, base: str | None = None,
                     since_batch: int | None = None) -> int:
    """Write the current parts of all sessions, with their batch id, to the new location ``dest``.

    Returns the highest batch id summarized, for ``current_sessions`` and
    ``start_sessions``; the log itself is left as it is.
    """
    _session_parts(spark, path, None, base, since_batch).write.mode("errorifexists").partitionBy("day").parquet(dest)
    top = spark.read.schema(SESSION_PARTS).parquet(dest).agg(F.max(BATCH_COLUMN)).first()[0]
    return -1 if top is None else int(top)


def event_parts(events: DataFrame, gap_minutes: int) -> DataFrame:
    """The span that each event keeps its session open, cut at midnights.

    A part that goes on after midnight reaches one microsecond beyond it, so
    that it overlaps the next part, which one that ends there does not.
    """
    end = F.col("start_date") + F.make_dt_interval(mins=F.lit(int(gap_minutes)))
    days = F.sequence(utc_day(F.col("start_date")), utc_day(F.timestamp_micros(F.unix_micros(end) - 1)))
    cut = events.select("employees_id", "start_date", end.alias("end"), F.posexplode(days).alias("at", "day"))
    midnight, beyond = F.col("day").cast("timestamp"), F.timestamp_micros(F.unix_micros(F.date_add("day", 1).cast("timestamp")) + 1)
    return cut.select("employees_id", "day", F.greatest("start_date", midnight).alias("start"), F.least("end", beyond).alias("reach"),
                      (F.col("at") == 0).cast("bigint").alias("weight"))


def session_batch_writer(path: str, gap_minutes: int, base: str | None = None, since_batch: int | None = None):
    """``foreachBatch`` function maintaining the session log at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = event_parts(batch.select("employees_id", "start_date"), gap_minutes)
        days = [row["day"] for row in new.select("day").distinct().collect()]
        held = _session_parts(batch.sparkSession, path, batch_id, base, since_batch, days) \
            .join(new.select("employees_id", "day").distinct(), ["employees_id", "day"], "left_semi")
        merged = merge_spans(held.select(*new.columns).unionByName(new), ["employees_id", "day"], touching_merges=False)
        (merged.select("employees_id", F.col("span_start").alias("start"), F.col("span_end").alias("reach"), "weight", "day",
                       F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FOLDERS).parquet(path))

    return write


def start_sessions(activity: DataFrame, path: str, checkpoint: str, gap_minutes: int = 30,
                   trigger: dict | None = None, base: str | None = None, since_batch: int | None = None):
    """Start the query maintaining sessions from an activity stream.

    After ``compact_sessions``, pass its ``dest`` and returned batch id so
    each micro-batch reads the compacted base instead of the whole log.
    """
    spark = activity.sparkSession
    spark.createDataFrame([], SESSION_PARTS).write.mode("append").partitionBy(*FOLDERS).parquet(path)
    return (activity.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(session_batch_writer(path, gap_minutes, base, since_batch))
            .trigger(**(trigger or {"availableNow": True})).start())
