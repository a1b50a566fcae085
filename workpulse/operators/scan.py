"""Running (prefix) aggregates over ordered groups without one task per group.

A window ``partitionBy(group).orderBy(t)`` puts a whole group in one task:
fine for a typical employee, fatal for one that holds a third of all events.
``chunked_scan`` cuts every group into time chunks and computes the scan in
three steps, all built-in operators:

1. a local running aggregate within each (group, chunk) window;
2. one summary row per (group, chunk) from a hash aggregate, and the carry
   into each chunk from a window over those summaries (a group's summaries
   number its chunks, bounded by the time span, not by its events);
3. the carry joined back on (group, chunk) and combined with the local value.

The (group, chunk) keys of step 1 and step 3 agree, so the planner reuses one
hash partitioning for the window and the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}

MICROS = 1_000_000
# Chunks with more rows than this are cut into narrower ones.
DEFAULT_TARGET_ROWS = 1_000_000


def add_time_chunks(df: DataFrame, group_cols: list[str], ts: Column, base_seconds: int,
                    target_rows: int = DEFAULT_TARGET_ROWS, out_col: str = "_chunk") -> DataFrame:
    """Add ``out_col``: the start of each row's time chunk within its group, in microseconds.

    Chunks are ``base_seconds`` wide.  One that holds more than ``target_rows``
    rows of a group is cut into equal parts of about that many, whatever the
    group holds at other times: a few misdated rows do not widen the rest.  A
    group with a third of all events is thus spread over many tasks, while
    ordinary groups keep wide chunks and a small summary.  The counts are a
    hash aggregate, of which only the heavy chunks are kept.  There are at most
    total rows / ``target_rows`` of them (a million, about 40 MB, for 10^12
    rows at the default target), so that list is broadcast and the big side is
    never shuffled by group.
    """
    micros = F.unix_micros(ts)
    base = int(base_seconds) * MICROS
    chunked = df.withColumn(out_col, micros - F.pmod(micros, F.lit(base)))
    heavy = (chunked.groupBy(*group_cols, out_col)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_first"), F.max(micros).alias("_last"))
             .where(F.col("_n") > target_rows)
             .select(*group_cols, out_col, "_first",
                     F.ceil((F.col("_last") - F.col("_first") + 1) * (F.lit(target_rows) / F.col("_n"))).alias("_width")))
    joined = chunked.join(F.broadcast(heavy), [*group_cols, out_col], "left")
    part = micros - F.pmod(micros - F.col("_first"), F.col("_width"))
    return joined.withColumn(out_col, F.coalesce(part, F.col(out_col))).drop("_first", "_width")


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def chunked_scan(df: DataFrame, group_cols: list[str], chunk: Column | str, order_cols: list[Column],
                 value: Column, how: str, out_col: str, reverse: bool = False,
                 include_current: bool = True) -> DataFrame:
    """Add ``out_col``: the ``how`` aggregate of ``value`` over the rows before
    (or, with ``reverse``, after) each row of its group, in ``order_cols`` order.

    ``chunk`` must be non-decreasing along the order (for example the hour of
    the ordering timestamp, or a column added by ``add_time_chunks``; a
    column name is kept, so consecutive scans reuse one partitioning).  ``include_current`` adds the row itself and its
    peers (rows equal on the order keys).  Without it, the frame stops just
    before the row, so among peers the first one (in sort order) sees none of
    the others; use it only where peers are interchangeable.
    """
    agg = _AGGS[how]
    chunk_col = chunk if isinstance(chunk, str) else "_chunk"
    keyed = df if isinstance(chunk, str) else df.withColumn(chunk_col, chunk)
    keyed = keyed.withColumn("_value", value)
    part = [*group_cols, chunk_col]
    # An inclusive scan uses a RANGE frame so rows tied on the order keys
    # (peers) all see each other: the result must not depend on how a sort
    # happened to arrange equal keys.
    # Backwards is a descending order: Spark computes a frame that ends at the
    # last row anew for every row, one that starts at the first only once.
    by_order = Window.partitionBy(*part).orderBy(*[F.desc(c) if reverse else F.asc(c) for c in order_cols])
    local_w = (by_order.rangeBetween(Window.unboundedPreceding, Window.currentRow) if include_current
               else by_order.rowsBetween(Window.unboundedPreceding, -1))
    local = keyed.withColumn("_local", agg("_value").over(local_w))
    summaries = keyed.groupBy(*part).agg(agg("_value").alias("_chunk_value"))
    chunks = Window.partitionBy(*group_cols).orderBy(F.desc("_chunk") if reverse else F.asc("_chunk"))
    carry_w = chunks.rowsBetween(Window.unboundedPreceding, -1)
    carries = summaries.select(*part, agg("_chunk_value").over(carry_w).alias("_carry"))
    joined = local.join(carries, part, "inner")
    dropped = ["_value", "_local", "_carry"] + ([] if isinstance(chunk, str) else [chunk_col])
    return joined.withColumn(out_col, _combine(how, F.col("_carry"), F.col("_local"))).drop(*dropped)
