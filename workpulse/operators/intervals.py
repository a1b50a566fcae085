"""Interval analytics over activity events: concurrency, overlaps, merging, shifts.

Every operator is built from sorting-free aggregates plus ``chunked_scan``,
so no single employee or location is processed in one task and no pairs of
events are ever materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.time import utc_day
from workpulse.operators.scan import DEFAULT_TARGET_ROWS, add_time_chunks, chunked_scan

DEFAULT_CHUNK_SECONDS = 3600


def usable_intervals(activity: DataFrame) -> DataFrame:
    """Rows with a known end not before their start."""
    return activity.where(F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))


def peak_concurrency(activity: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                     target_rows: int = DEFAULT_TARGET_ROWS, group_col: str = "location") -> DataFrame:
    """Largest number of simultaneous activities per ``group_col`` and start day.

    Each positive-length interval ``[start, end)`` becomes a +1 event at its
    start and a -1 event at its end, grouped by ``group_col`` and the UTC day
    of its start.  At equal instants ends sort before starts (half-open), and
    the running sum's maximum is the peak.  Rows with a null group are left
    out.
    """
    rows = (usable_intervals(activity.where(F.col(group_col).isNotNull()))
            .where(F.col("end_date") > F.col("start_date"))
            .select(group_col, utc_day(F.col("start_date")).alias("day"), "start_date", "end_date"))
    edges = rows.select(
        group_col, "day",
        F.explode(F.array(
            F.struct(F.col("start_date").alias("t"), F.lit(1).alias("delta")),
            F.struct(F.col("end_date").alias("t"), F.lit(-1).alias("delta")),
        )).alias("e"),
    ).select(group_col, "day", F.col("e.t").alias("t"), F.col("e.delta").alias("delta"))
    chunked = add_time_chunks(edges, [group_col, "day"], F.col("t"), chunk_seconds, target_rows)
    running = chunked_scan(chunked, [group_col, "day"], "_chunk",
                           [F.col("t"), F.col("delta")], F.col("delta"), "sum", "open")
    return running.groupBy(group_col, "day").agg(F.max("open").cast("bigint").alias("peak"))


def overlapping_pairs(activity: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                      target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per employee: usable events and unordered pairs of them sharing an instant.

    Among ``m`` positive-length intervals, the pairs that do not overlap are
    exactly the ordered pairs with ``end_j <= start_i``; so the answer is
    ``m(m-1)/2`` minus that count, which a sweep computes as the number of
    ends seen at or before each start.  Zero-length rows count as events but
    never overlap.
    """
    usable = usable_intervals(activity).select("employees_id", "start_date", "end_date")
    totals = usable.groupBy("employees_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("end_date") > F.col("start_date")).alias("_m"),
    )
    positive = usable.where(F.col("end_date") > F.col("start_date"))
    edges = positive.select(
        "employees_id",
        F.explode(F.array(
            F.struct(F.col("end_date").alias("t"), F.lit(0).alias("kind")),
            F.struct(F.col("start_date").alias("t"), F.lit(1).alias("kind")),
        )).alias("e"),
    ).select("employees_id", F.col("e.t").alias("t"), F.col("e.kind").alias("kind"))
    chunked = add_time_chunks(edges, ["employees_id"], F.col("t"), chunk_seconds, target_rows)
    ends_before = chunked_scan(chunked, ["employees_id"], "_chunk",
                               [F.col("t"), F.col("kind")], (F.col("kind") == 0).cast("bigint"),
                               "sum", "ends_so_far")
    # Both outgrow 64 bits long before the result does.
    disjoint = (ends_before.where(F.col("kind") == 1).groupBy("employees_id")
                .agg(F.sum(F.col("ends_so_far").cast("decimal(28,0)")).alias("_disjoint")))
    m = F.col("_m").cast("decimal(19,0)")
    return (totals.join(disjoint, "employees_id", "left")
            .select("employees_id", "events",
                    (m * (m - 1) / 2 - F.coalesce(F.col("_disjoint"), F.lit(0))).cast("bigint")
                    .alias("overlapping_pairs")))


def _islands(rows: DataFrame, group_cols: list[str], start: str, reach: Column, new_island,
             chunk_seconds: int, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Assign each row the start of its island.

    ``reach`` is how far a row extends; a row starts a new island when
    ``new_island(start, previous_reach)`` holds, where ``previous_reach`` is
    the largest reach among the rows before it.
    """
    order = [F.col(start), F.col("_reach")]
    with_reach = add_time_chunks(rows.withColumn("_reach", reach), group_cols, F.col(start),
                                 chunk_seconds, target_rows)
    prev = chunked_scan(with_reach, group_cols, "_chunk", order, F.col("_reach"), "max", "_prev_reach",
                        include_current=False)
    flagged = prev.withColumn(
        "_island_start",
        F.when(F.col("_prev_reach").isNull() | new_island(F.col(start), F.col("_prev_reach")), F.col(start)))
    return chunked_scan(flagged, group_cols, "_chunk", order, F.col("_island_start"), "max",
                        "island_start").drop("_chunk")


def merge_spans(spans: DataFrame, group_cols: list[str], touching_merges: bool,
                chunk_seconds: int = DEFAULT_CHUNK_SECONDS, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Merge weighted spans ``(start, reach, weight)`` per group into maximal spans.

    With ``touching_merges`` spans are closed and merge when they overlap or
    touch; otherwise they are half-open and merge only when they overlap.
    Returns the group columns, ``span_start``, ``span_end`` and the summed
    ``weight`` of each merged span.
    """
    if touching_merges:
        def new_island(s, prev_reach):
            return s > prev_reach
    else:
        def new_island(s, prev_reach):
            return s >= prev_reach
    islands = _islands(spans, group_cols, "start", F.col("reach"), new_island, chunk_seconds, target_rows)
    return (islands.groupBy(*group_cols, F.col("island_start").alias("span_start"))
            .agg(F.max("reach").alias("span_end"), F.sum("weight").cast("bigint").alias("weight")))


def merge_busy_intervals(activity: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                         target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Maximal busy periods per employee from overlapping or touching intervals.

    Closed intervals merge when they overlap or touch, so a row opens a new
    period only when it starts strictly after every earlier row has ended.
    """
    spans = usable_intervals(activity).select(
        "employees_id", F.col("start_date").alias("start"), F.col("end_date").alias("reach"),
        F.lit(1).cast("bigint").alias("weight"))
    return merge_spans(spans, ["employees_id"], True, chunk_seconds, target_rows).select(
        "employees_id", F.col("span_start").alias("busy_start"), F.col("span_end").alias("busy_end"),
        F.col("weight").alias("events"))


def sessionize(activity: DataFrame, gap_minutes: int = 30, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
               target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Activity sessions per employee with an inactivity gap.

    Each event covers ``[start, start + gap)``; events whose spans overlap,
    directly or through others, form one session.
    """
    gap = F.make_dt_interval(mins=F.lit(int(gap_minutes)))
    spans = activity.select(
        "employees_id", F.col("start_date").alias("start"), (F.col("start_date") + gap).alias("reach"),
        F.lit(1).cast("bigint").alias("weight"))
    return merge_spans(spans, ["employees_id"], False, chunk_seconds, target_rows).select(
        "employees_id", F.col("span_start").alias("session_start"), F.col("span_end").alias("session_end"),
        F.col("weight").alias("events"))


def shift_lengths(activity: DataFrame, chunk_seconds: int = 86400,
                  target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Pair each arrival with the employee's next departure.

    The departure of an arrival at ``t`` is the employee's departure with the
    smallest start at or after ``t``, unless another arrival starts strictly
    between them.  Both lookups are reverse running minimums (a forward as-of
    join) computed with ``chunked_scan``.
    """
    arrivals = activity.where(F.col("action") == "Arriving").select(
        "employees_id", F.col("start_date").alias("t"))
    leaving = activity.where(F.col("action").isin("Leaving", "left") & F.col("end_date").isNotNull()).select(
        "employees_id", F.col("start_date").alias("t"), "end_date")
    # Departure lookup: arrivals sort before departures at the same instant so
    # an equal-time departure is still "at or after" the arrival.
    events = (arrivals.select("employees_id", "t", F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("end_date"))
              .unionByName(leaving.select("employees_id", "t", F.lit(1).alias("kind"), "end_date")))
    departure = F.when(F.col("kind") == 1, F.struct(F.col("t").alias("dep_start"), F.col("end_date").alias("dep_end")))
    chunked = add_time_chunks(events, ["employees_id"], F.col("t"), chunk_seconds, target_rows)
    with_dep = chunked_scan(chunked, ["employees_id"], "_chunk",
                            [F.col("t"), F.col("kind")], departure, "min", "next_departure", reverse=True)
    arrivals_with_dep = with_dep.where(F.col("kind") == 0).drop("_chunk")
    # Next strictly later arrival, over distinct arrival times.
    distinct_times = arrivals.distinct()
    next_arrival = chunked_scan(add_time_chunks(distinct_times, ["employees_id"], F.col("t"), chunk_seconds,
                                                target_rows),
                                ["employees_id"], "_chunk", [F.col("t")], F.col("t"), "min", "next_arrival",
                                reverse=True, include_current=False).drop("_chunk")
    paired = arrivals_with_dep.join(next_arrival, ["employees_id", "t"], "left")
    dep_start = F.col("next_departure.dep_start")
    blocked = F.col("next_arrival").isNotNull() & (F.col("next_arrival") < dep_start)
    left_at = F.when(dep_start.isNotNull() & ~blocked, F.col("next_departure.dep_end"))
    minutes = F.floor((F.unix_micros(left_at) - F.unix_micros(F.col("t"))) / F.lit(60_000_000)).cast("bigint")
    return paired.select("employees_id", F.col("t").alias("arrived_at"), left_at.alias("left_at"),
                         minutes.alias("shift_minutes"))


def contact_hours(located: DataFrame, names: list[str], chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                  target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """How long people of different departments are in one location together.

    ``located`` has location, department_name (one of ``names``, a small
    vocabulary), start_date and end_date.  No pairs of events are made: with
    ``a`` people of one department and ``b`` of another present, the time they
    share is the sum of ``-t`` times the change of ``a * b`` over all arrivals
    and departures ``t``.  An event of the first department changes it by
    ``b``, so each event adds one number for every other department.  Busy
    locations are cut into time chunks, whose sums are combined afterwards.
    """
    names = sorted(name for name in names if name is not None)
    present = located.where(F.col("location").isNotNull() & F.col("department_name").isNotNull() & (F.col("end_date") > F.col("start_date")))
    edges = present.select("location", "department_name", F.explode(F.array(
        F.struct(F.col("start_date").alias("t"), F.lit(1).cast("long").alias("delta")),
        F.struct(F.col("end_date").alias("t"), F.lit(-1).cast("long").alias("delta")))).alias("e")).select("location", "department_name", "e.*")
    chunked = add_time_chunks(edges, ["location"], F.col("t"), chunk_seconds, target_rows)

    def of(name: str, value: str) -> Column:
        return F.when(F.col("department_name") == name, F.col(value)).otherwise(0)

    def exact(value: Column | str) -> Column:
        return F.col(value).cast("decimal(19,0)") if isinstance(value, str) else value.cast("decimal(19,0)")

    # People are counted from the start of the chunk here, and so is time; both may be negative or small.
    places = range(len(names))
    running = Window.partitionBy("location", "_chunk").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = F.col("delta") * (F.unix_micros("t") - F.col("_chunk"))
    local = chunked.select("location", "_chunk", "department_name", "delta", moved.alias("moved"),
                           *[F.sum(of(name, "delta")).over(running).alias(f"_here_{at}") for at, name in enumerate(names)])
    sums = local.groupBy("location", "_chunk", "department_name").agg(
        F.sum("delta").alias("delta"), F.sum("moved").alias("moved"),
        *[F.sum(F.col("delta") * F.col(f"_here_{at}")).alias(f"_met_{at}") for at in places],
        *[F.sum(exact(F.col("moved") * F.col(f"_here_{at}"))).alias(f"_moved_{at}") for at in places])

    earlier = Window.partitionBy("location").orderBy("_chunk").rangeBetween(Window.unboundedPreceding, -1)
    carried = sums.select("*", *[F.coalesce(F.sum(of(name, "delta")).over(earlier), F.lit(0)).alias(f"_before_{at}") for at, name in enumerate(names)])

    def shared(at: int) -> Column:
        before = exact(f"_before_{at}")
        change = (before * exact("delta") + exact(f"_met_{at}")).cast("decimal(20,0)")
        return -F.sum((exact("_chunk") * change + before * exact("moved") + F.col(f"_moved_{at}")).cast("decimal(38,0)"))

    others = carried.groupBy("location", "department_name").agg(
        F.array(*[F.struct(F.lit(name).alias("name"), shared(at).alias("micros")) for at, name in enumerate(names)]).alias("others"))
    return (others.select("location", "department_name", F.explode("others").alias("other")).where("department_name != other.name")
            .groupBy("location", F.least("department_name", "other.name").alias("department_a"),
                     F.greatest("department_name", "other.name").alias("department_b"))
            .agg(F.sum("other.micros").alias("micros")).where("micros > 0")
            .select("location", "department_a", "department_b", (F.col("micros").cast("double") / 3.6e9).alias("contact_hours")))
