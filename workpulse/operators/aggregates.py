"""Aggregates over raw and enriched activity.

Every aggregate here is a hash aggregate: Spark combines rows map-side before
the shuffle, so a hot employee or department sends one partial row per task,
not its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.time import hour_start, utc_day
from workpulse.operators.taxonomy import in_category

CATEGORIES = ("work", "necessity", "shift", "fun", "unknown")


def _sum_long(col: str) -> F.Column:
    return F.sum(F.col(col)).cast("bigint")


def stats_per_department(enriched: DataFrame) -> DataFrame:
    """``total_complexity`` per department name over all categories."""
    return enriched.groupBy("department_name").agg(_sum_long("complexity").alias("total_complexity"))


def working_minutes(enriched: DataFrame) -> DataFrame:
    """``total_minutes`` of work per employee."""
    return (in_category(enriched, "work").groupBy("employees_id")
            .agg(_sum_long("duration_minutes").alias("total_minutes")))


def departures(df: DataFrame, actions=("Leaving", "left")) -> DataFrame:
    """``(employees_id, end_date)`` per departure event, repeats kept."""
    return df.where(F.col("action").isin(*actions)).select("employees_id", "end_date")


def top_k_with_ties(df: DataFrame, group_cols: list[str], value_col: str, k: int, member_col: str,
                    buckets: int = 64) -> DataFrame:
    """Rows whose ``rank`` (1 + members of the group with a strictly larger value) is at most ``k``.

    Exact, without ranking a whole group in one task.  Members are first
    spread over ``buckets`` hash buckets per group and only each bucket's top
    ``k`` (ties kept) survive: a member of the global top ``k`` is in its
    bucket's top ``k``, and every member ranked above it survives too, so
    ranking the survivors (at most about ``buckets * k`` per group) gives
    the exact global rank.
    """
    value = F.col(value_col)
    bucket = F.pmod(F.xxhash64(F.col(member_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, bucket).orderBy(value.desc())
    survivors = df.withColumn("_local_rank", F.rank().over(local)).where(F.col("_local_rank") <= k)
    overall = Window.partitionBy(*group_cols).orderBy(value.desc())
    return (survivors.withColumn("rank", F.rank().over(overall).cast("int"))
            .where(F.col("rank") <= k).drop("_local_rank"))


def hourly_location_starts(activity: DataFrame) -> DataFrame:
    """Events and distinct employees per location and UTC hour of start."""
    return (activity.groupBy("location", hour_start(F.col("start_date")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("employees_id").alias("employees")))


def daily_attendance(activity: DataFrame) -> DataFrame:
    """First arrival, last departure and event count per employee and UTC day."""
    return (activity.groupBy("employees_id", utc_day(F.col("start_date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.min(F.when(F.col("action") == "Arriving", F.col("start_date"))).alias("first_arrival"),
                 F.max(F.when(F.col("action").isin("Leaving", "left"), F.col("end_date"))).alias("last_leaving")))


def approx_duration_quantiles(activity: DataFrame, catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile duration per known action.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    sketches across tasks; with ``accuracy`` 10000 the rank error is at most
    1/10000 of the group's size.
    """
    from workpulse.functions.time import duration_minutes

    known = activity.join(F.broadcast(catalog.select("action")), "action", "left_semi")
    usable = known.where(F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    d = duration_minutes(F.col("start_date"), F.col("end_date"))
    return (usable.groupBy("action")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx(d, [0.5, 0.9], accuracy).alias("q"))
            .select("action", "events", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))
