"""Catalog tables changed in place: missed refreshes, repair and erasure against plain versions."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from workpulse.plans import upkeep
from workpulse.schemas import TABLE_SCHEMAS
from workpulse.session import scratch_path
from workpulse.sources.catalog import Lake
from workpulse.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


def make_lake(spark, rows: dict) -> Lake:
    lake = Lake.named(*[f"{name}_{uuid.uuid4().hex[:8]}" for name in ("staff", "activity_log", "curated_staff", "curated_activity")])
    for name, table in lake.tables().items():
        table.create(rows[name], scratch_path(spark, name))
    return lake


@pytest.fixture(params=["small", "odd"])
def lake(spark, request):
    root = request.getfixturevalue(request.param)
    made = make_lake(spark, {name: read_table(spark, root, name) for name in ("staff", "activity_log", "curated_staff", "curated_activity")})
    yield made
    for table in made.tables().values():
        spark.sql(f"DROP TABLE {table.name}")


def contents(spark, table) -> Counter:
    return Counter(map(tuple, spark.table(table.name).select(*table.columns).collect()))


def files_by_day(spark, table) -> dict:
    found = {}
    for row in spark.table(table.name).select(table.day, F.col("_metadata.file_path").alias("file")).distinct().collect():
        found.setdefault(row[0], set()).add(row[1])
    return found


def plain_catch_up(spark, lake):
    """One refresh after the other, as they should have run."""
    tables = {name: (contents(spark, raw), contents(spark, curated)) for name, (raw, curated) in lake.sources().items()}
    raw, curated = tables["curated_activity"]
    raw = tables["curated_activity"] = (Counter(), curated)
    for row, n in contents(spark, lake.activity_log).items():
        raw[0][row[:6]] += n
    raw = raw[0]
    latest, landed = max(row[4] for row in curated), max(row[4] for row in raw)
    run = latest.replace(minute=0, second=0, microsecond=0)
    run += HOUR if run < latest else dt.timedelta(0)
    report = Counter()
    while run < landed + HOUR:
        for name, at in (("curated_staff", 5), ("curated_activity", 4)):
            source, target = tables[name]
            missing = Counter({row: n - target[row] for row, n in source.items() if run - HOUR <= row[at] <= run and n > target[row]})
            report[run, name] = missing.total()
            target.update(missing)
        run += HOUR
    return report, {name: pair[1] for name, pair in tables.items()}


def test_catch_up_does_what_hourly_refreshes_would(spark, lake):
    expected, tables = plain_catch_up(spark, lake)
    found = upkeep.catch_up(spark, lake).collect()
    assert len(found) == len(expected) and {tuple(row[:2]): row[2] for row in found} == dict(expected)
    assert {name: contents(spark, pair[1]) for name, pair in lake.sources().items()} == tables
    assert all(row["rows_appended"] == 0 for row in upkeep.catch_up(spark, lake).collect())


def test_catch_up_appends_staff_and_takes_whole_hours_once(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2024-05-01 {text}")
    staff = [(i, "A", "B", None, 1, at(time)) for i, time in enumerate(("08:59:59", "09:00", "10:00", "10:00", "10:30", "12:00", "12:01"))]
    events = [(1, i, "Coding", None, at(time), None, at("12:00")) for i, time in enumerate(("09:00", "09:30", "10:00", "11:00", "11:00", "11:40"))]
    raw = {"staff": spark.createDataFrame(staff + staff[4:5], TABLE_SCHEMAS["staff"]),
           "activity_log": spark.createDataFrame(events + events[3:4], TABLE_SCHEMAS["activity_log"])}
    lake = make_lake(spark, raw | {"curated_staff": raw["staff"].where("id = 2"), "curated_activity": raw["activity_log"].where("employees_id = 1")})
    expected, _ = plain_catch_up(spark, lake)
    assert expected[at("10:00"), "curated_staff"] == 2 and expected[at("12:00"), "curated_staff"] == 1
    assert {tuple(row[:2]): row[2] for row in upkeep.catch_up(spark, lake).collect()} == dict(expected)
    empty = make_lake(spark, raw | {"curated_staff": raw["staff"], "curated_activity": raw["activity_log"].where("false")})
    assert upkeep.catch_up(spark, empty).count() == 0


def test_reconcile_changes_only_days_that_differ(spark, lake):
    before = {name: (contents(spark, raw), contents(spark, curated), files_by_day(spark, curated)) for name, (raw, curated) in lake.sources().items()}
    report = upkeep.reconcile(spark, lake).collect()
    expected = {}
    for name, (raw, curated) in lake.sources().items():
        wanted, held, files = before[name]
        width, at = len(curated.columns), curated.columns.index(curated.time)
        short = Counter()
        for row, n in wanted.items():
            short[row[:width]] += n
        for row in short.keys() | held.keys():
            counts = expected.setdefault((name, row[at].date()), [0, 0, 0, 0])
            for place, n in enumerate((held[row], max(short[row] - held[row], 0), max(held[row] - short[row], 0), short[row])):
                counts[place] += n
        assert contents(spark, curated) == short
        after = files_by_day(spark, curated)
        for day, old in files.items():
            _, added, removed, left = expected[name, day]
            if not removed:
                assert old <= after[day] and (added or old == after[day])
            else:
                assert not left or old.isdisjoint(after[day])
    assert {tuple(row[:2]): list(row[2:]) for row in report} == expected
    assert all(row["rows_added"] == row["rows_removed"] == 0 for row in upkeep.reconcile(spark, lake).collect())


def test_erasure_leaves_other_rows_and_days_alone(spark, lake):
    lonely = lake.curated_activity.read(spark).groupBy("start_date_day").agg(F.count_distinct("employees_id").alias("n"), F.max("employees_id").alias("i")) \
        .where("n = 1").limit(1).collect()
    ids = {17, -5, *(row["i"] for row in lonely)}
    before = {name: (contents(spark, table), files_by_day(spark, table)) for name, table in lake.tables().items()}
    report = {row["table_name"]: tuple(row[1:]) for row in upkeep.erase_employees(spark, lake, ids).collect()}
    for name, table in lake.tables().items():
        held, files = before[name]
        of, at = table.columns.index(table.employee), table.columns.index(table.time)
        left = Counter({row: n for row, n in held.items() if row[of] not in ids})
        assert contents(spark, table) == left
        assert report[name] == (held.total(), held.total() - left.total(), left.total())
        touched = {row[at].date() for row in held if row[of] in ids}
        after = files_by_day(spark, table)
        assert all(after[day] == old for day, old in files.items() if day not in touched)
        assert all(old.isdisjoint(after.get(day, set())) for day, old in files.items() if day in touched)
    assert all(row["rows_erased"] == 0 for row in upkeep.erase_employees(spark, lake, ids).collect())
