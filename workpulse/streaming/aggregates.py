"""Continuous hourly aggregates over landing activity.

The activity stream is enriched against static dimensions (stream-static
joins) and aggregated per event hour.  The staff dimension is an aggregate
over the whole staff table; ``materialized_staff_dimension`` computes it once
per query start and checkpoints it to the shared checkpoint folder, instead
of recomputing it for every micro-batch (restart the query to pick up newly
promoted staff records).  Without a
watermark every hourly window stays updatable, so late events are counted
whenever they land; results are emitted in update mode into a changelog.
With a watermark (``watermarked_hourly_complexity``) windows close and events
arriving later than the delay are dropped, bounding the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.operators.staff import salted
from workpulse.operators.taxonomy import in_category
from workpulse.plans.enrich import enrich_events, staff_dimension
from workpulse.session import checkpoint_root


# Largest staff dimension broadcast to the stream's tasks (rows of three
# columns, well under the broadcast size limit).
MAX_BROADCAST_STAFF_ROWS = 1_000_000


def materialized_staff_dimension(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """The staff dimension computed once and checkpointed (lineage cut).

    Streaming plans are not re-planned adaptively, so the join strategy is
    fixed here: the dimension is broadcast when its counted size allows,
    and otherwise joined by shuffle, busy employees spread over several tasks.
    """
    checkpoint_root(staff.sparkSession)
    dims = staff_dimension(staff, departments).checkpoint(eager=True)
    return F.broadcast(dims) if dims.count() <= MAX_BROADCAST_STAFF_ROWS else salted(dims)


def _hourly(df: DataFrame, key: str, value: DataFrame) -> DataFrame:
    return (df.groupBy(F.window("start_date", "1 hour").alias("w"), key)
            .agg(F.sum(value).cast("bigint").alias("_total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "_total"))


def hourly_department_complexity(activity: DataFrame, dims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Total complexity per event hour and department, as a streaming aggregate."""
    enriched = enrich_events(activity, dims, catalog)
    return _hourly(enriched, "department_name", F.col("complexity")).withColumnRenamed("_total", "total_complexity")


def hourly_work_minutes(activity: DataFrame, dims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Work minutes per event hour and employee, as a streaming aggregate."""
    enriched = in_category(enrich_events(activity, dims, catalog), "work")
    return _hourly(enriched, "employees_id", F.col("duration_minutes")).withColumnRenamed("_total", "total_minutes")


def watermarked_hourly_complexity(activity: DataFrame, dims: DataFrame, catalog: DataFrame,
                                  delay: str = "2 hours") -> DataFrame:
    """Hourly department complexity that closes windows behind an event-time watermark.

    A window is final (and emitted in append mode) once the watermark, the
    latest event time seen minus ``delay``, passes its end; events older than
    the watermark are dropped and counted in the query's progress as
    ``numRowsDroppedByWatermark``.
    """
    timed = activity.withWatermark("start_date", delay)
    return hourly_department_complexity(timed, dims, catalog)


def latest_whereabouts(activity: DataFrame) -> DataFrame:
    """Where each employee was last seen, as a streaming aggregate.

    The event with the latest start counts, of equal ones the last to land, then
    the greatest action and location.  Late and repeated events change nothing.
    """
    latest = F.max(F.struct("start_date", "landed_at", "action", "location"))
    return activity.groupBy("employees_id").agg(latest.alias("last")).select(
        "employees_id", F.col("last.start_date").alias("seen_at"), "last.action", "last.location",
        F.coalesce(F.col("last.action").isin("Leaving", "left"), F.lit(False)).alias("has_left"))
