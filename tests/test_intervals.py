"""Interval operators: small worked cases and independence from the chunk width."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical_rows
from workpulse.operators import intervals
from workpulse.operators.scan import add_time_chunks
from workpulse.schemas import ACTIVITY_LOG
from workpulse.sources.tables import read_table


def t(minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 5, 8, 0) + dt.timedelta(minutes=minute)


def activity(spark, rows):
    return spark.createDataFrame(
        [(i, emp, act, loc, t(s), None if e is None else t(e), t(0)) for i, (emp, act, loc, s, e) in enumerate(rows)],
        ACTIVITY_LOG)


def test_small_worked_intervals(spark):
    df = activity(spark, [
        (1, "Coding", "OFFICE", 0, 30),
        (1, "Coding", "OFFICE", 0, 30),      # exact duplicate: overlaps its twin
        (1, "Meeting", "OFFICE", 30, 40),     # touches: merges into one busy period, no overlap
        (1, "Testing", "OFFICE", 50, 50),     # zero length: counts as event, never overlaps
        (1, "Testing", "OFFICE", 70, None),   # no end: unusable
        (2, "Eating", "KITCHEN", 100, 90),    # ends before it starts: unusable
        (2, "Eating", "KITCHEN", 0, 10),
    ])
    pairs = {r[0]: (r[1], r[2]) for r in intervals.overlapping_pairs(df).collect()}
    assert pairs == {1: (4, 1), 2: (1, 0)}
    busy = sorted((r[0], r[1], r[2], r[3]) for r in intervals.merge_busy_intervals(df).collect())
    assert busy == [(1, t(0), t(40), 3), (1, t(50), t(50), 1), (2, t(0), t(10), 1)]
    peak = {(r[0], r[1]): r[2] for r in intervals.peak_concurrency(df).collect()}
    assert peak == {("OFFICE", dt.date(2024, 3, 5)): 2, ("KITCHEN", dt.date(2024, 3, 5)): 1}


def test_shift_pairing(spark):
    df = activity(spark, [
        (1, "Arriving", "PARKING", 0, 1),
        (1, "Leaving", "PARKING", 300, 301),
        (1, "Arriving", "PARKING", 400, 401),
        (1, "Arriving", "PARKING", 500, 501),   # blocks the previous arrival's departure
        (1, "left", "PARKING", 600, 602),
        (2, "Arriving", "PARKING", 0, 1),       # no departure at all
    ])
    got = sorted((r[0], r[1], r[2], r[3]) for r in intervals.shift_lengths(df).collect())
    assert got == [(1, t(0), t(301), 301), (1, t(400), None, None), (1, t(500), t(602), 102),
                   (2, t(0), None, None)]


@pytest.mark.parametrize("op", ["peak_concurrency", "overlapping_pairs", "merge_busy_intervals", "sessionize"])
def test_result_does_not_depend_on_chunk_width(spark, odd, op):
    df = read_table(spark, odd, "activity_log")
    fn = getattr(intervals, op)
    fine = canonical_rows(fn(df, chunk_seconds=60).collect())
    coarse = canonical_rows(fn(df, chunk_seconds=7 * 86400).collect())
    # A tiny row target makes every busy group "hot" and narrows its chunks.
    narrowed = canonical_rows(fn(df, chunk_seconds=7 * 86400, target_rows=20).collect())
    assert fine == coarse == narrowed


def test_shift_lengths_do_not_depend_on_chunk_width(spark, odd):
    df = read_table(spark, odd, "activity_log")
    assert (canonical_rows(intervals.shift_lengths(df, chunk_seconds=3600).collect())
            == canonical_rows(intervals.shift_lengths(df, chunk_seconds=30 * 86400).collect())
            == canonical_rows(intervals.shift_lengths(df, chunk_seconds=30 * 86400, target_rows=5).collect()))


def test_top_k_with_ties_matches_a_full_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from workpulse.operators.aggregates import top_k_with_ties

    # Made-up totals with many ties and one large group.
    rows = [("big", i, (i * 7919) % 23) for i in range(2000)] + [("small", i, i % 3) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, member long, v long")
    got = top_k_with_ties(df, ["g"], "v", 3, "member", buckets=16)
    full = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).cast("int"))
    want = full.where("rank <= 3")
    assert canonical_rows(got.select("g", "member", "v", "rank").collect()) == canonical_rows(want.collect())


def test_misdated_rows_do_not_widen_a_busy_employees_chunks(spark):
    rows = spark.range(5000).select(F.lit(17).alias("employees_id"), F.timestamp_micros(
        F.when(F.col("id") < 50, F.col("id")).otherwise(1_709_251_200_000_000 + F.col("id") * 60_000_000)).alias("t"))
    chunked = add_time_chunks(rows, ["employees_id"], F.col("t"), 30 * 86_400, target_rows=100)
    sizes = [row["count"] for row in chunked.groupBy("_chunk").count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 200


def test_contact_hours_of_a_busy_room_are_cut_into_chunks(spark):
    import random

    from workpulse.operators.intervals import contact_hours

    draw, start = random.Random(4), dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(400):
        begin = start + dt.timedelta(minutes=draw.randint(0, 300))
        rows.append((draw.choice(["hall", "hall", "hall", "lab", None]), draw.choice("ABC"), begin, begin + dt.timedelta(minutes=draw.randint(0, 90))))
    rows.append(("hall", "A", dt.datetime(1970, 1, 2), None))
    expected = {}
    for room, one, s, e in rows:
        for other_room, other, s2, e2 in rows:
            if room and room == other_room and one < other and e and e2 and min(e, e2) > max(s, s2):
                expected[room, one, other] = expected.get((room, one, other), 0) + (min(e, e2) - max(s, s2)).total_seconds() / 3600
    located = spark.createDataFrame(rows, "location string, department_name string, start_date timestamp, end_date timestamp")
    for target in (20, 1_000_000):
        found = contact_hours(located, ["C", "A", "B"], chunk_seconds=3600, target_rows=target).collect()
        assert {tuple(row[:3]): row[3] for row in found} == pytest.approx(expected)


def test_contact_hours_pair_departments_after_summing_events(spark):
    """Made-up stays; pairing departments for every event would grow with the square of their number."""
    import re

    from workpulse.operators.intervals import contact_hours

    noon = dt.datetime(2024, 3, 1, 12)
    rows = [("hall", name, noon, noon + dt.timedelta(hours=at + 1)) for at, name in enumerate(["A", "B", "B", None])]
    located = spark.createDataFrame(rows, "location string, department_name string, start_date timestamp, end_date timestamp")
    found = contact_hours(located, ["B", None, "A"])
    assert [tuple(row) for row in found.collect()] == [("hall", "A", "B", 2.0)]
    steps = re.findall(r"\b(Generate|Aggregate|Window|Join) ", found._jdf.queryExecution().optimizedPlan().toString())
    assert steps[steps.index("Generate") + 1] == "Aggregate"


def test_busy_employees_get_tasks_in_proportion(spark):
    from workpulse.operators.staff import join_busy_staff, spread_events

    events = spark.range(3000).select(F.when(F.col("id") % 2 == 0, 17).otherwise(F.col("id") % 50).alias("employees_id"), F.col("id").alias("event"))
    busy = spark.createDataFrame([(17, 15)], "employees_id long, _tasks int")
    sizes = [row["count"] for row in spread_events(events, busy).groupBy("employees_id", "_task").count().collect()]
    assert max(sizes) <= 200
    staff = spark.range(40).select(F.col("id").alias("employees_id"), (F.col("id") * 2).alias("department_id"))
    joined = join_busy_staff(events, staff, rows_per_task=100)
    assert joined.columns == ["employees_id", "event", "department_id"]
    assert sorted(joined.collect()) == sorted(events.join(staff, "employees_id").collect())


def test_looking_ahead_takes_time_in_proportion(spark):
    import time

    from workpulse.operators.scan import chunked_scan

    def seconds(rows):
        df = spark.range(rows).select(F.lit(1).alias("g"), F.lit(0).alias("_chunk"), F.col("id").alias("t"))
        begin = time.monotonic()
        ahead = chunked_scan(df, ["g"], "_chunk", [F.col("t")], F.col("t"), "min", "ahead", reverse=True, include_current=False)
        assert ahead.agg(F.sum(F.coalesce("ahead", F.lit(0)))).first()[0] == rows * (rows - 1) // 2
        return time.monotonic() - begin

    seconds(1000)
    # A frame computed anew for every row takes minutes for this many.
    assert seconds(200_000) < 20
