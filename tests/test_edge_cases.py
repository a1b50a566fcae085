"""Hand-worked edge cases of the analysis job under both profiles.

The staff and activity rows are made up for the test; expected values were
worked out by hand from the rules (window bounds, latest staff record,
duration rounding, category fill, departures).
"""

from __future__ import annotations

import datetime as dt

import pytest

from workpulse.operators.aggregates import departures, stats_per_department, working_minutes
from workpulse.operators.taxonomy import AS_WRITTEN, DEFAULT
from workpulse.plans.report import activity_report
from workpulse.schemas import ACTIVITY_LOG, ACTION_CATALOG, DEPARTMENTS, STAFF

AS_OF = "2024-01-15 00:30:00"
CATALOG = [
    ("Cooking", "necessity", 1, ["KITCHEN"]), ("Cleaning", "necessity", 1, ["KITCHEN"]),
    ("Dishwashing", "necessity", 1, ["KITCHEN"]), ("Eating", "necessity", 1, ["KITCHEN"]),
    ("Coding", "work", 5, ["OFFICE"]), ("Testing", "work", 3, ["OFFICE"]), ("Debugging", "work", 5, ["OFFICE"]),
    ("Meeting", "work", 2, ["OFFICE", "MEETING_ROOM"]), ("Presenting", "work", 2, ["MEETING_ROOM"]),
    ("Discussing", "work", 2, ["MEETING_ROOM"]), ("Brainstorming", "work", 4, ["MEETING_ROOM"]),
    ("Parking", "shift", 1, ["PARKING"]), ("Leaving", "shift", 1, ["PARKING"]), ("Arriving", "shift", 1, ["PARKING"]),
    ("Waiting", "shift", 1, ["PARKING"]), ("Playing", "fun", 1, ["PLAYING_ROOM"]), ("Gaming", "fun", 1, ["PLAYING_ROOM"]),
    ("Watching", "fun", 1, ["PLAYING_ROOM"]), ("Listening", "fun", 1, ["PLAYING_ROOM"]),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def inputs(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    departments = spark.createDataFrame(
        [(1, "IT", None), (2, "Administration", None), (3, "Sales", None), (4, "Marketing", None),
         (5, "Finance", None)], DEPARTMENTS)
    jan1 = ts("2024-01-01 00:00:00")
    staff = spark.createDataFrame([
        (1, "E1", "QA Engineer", "ext-1", 1, jan1),
        (2, "E2", "Sales Analyst", "ext-2", 3, jan1),
        (3, "E3", "Accountant", "ext-3", 99, jan1),           # department that does not exist
        (4, "E4", "Data Analyst", "ext-4", 1, jan1),
        (4, "E4", "Sales Manager", "ext-4", 3, ts("2024-01-10 00:00:00")),  # re-used id: latest wins
    ], STAFF)
    rows = [
        (1, "Coding", "OFFICE", "15 00:05:00", "15 00:35:00"),        # ends after as_of
        (1, "Debugging", "OFFICE", "15 00:10:00", "15 00:12:30"),     # 2.5 min rounds to 3
        (2, "Meeting", "OFFICE", "15 00:00:00.9", "15 00:00:30.1"),   # 29.2 s crossing seconds: 1 min
        (2, "Eating", "KITCHEN", "15 00:15:00", "15 00:25:00"),       # not work
        (2, "Napping", "OFFICE", "15 00:20:00", "15 00:25:00"),       # unknown action
        (1, "Testing", "OFFICE", "14 23:45:00", "15 00:15:00"),       # before midnight
        (1, "Coding", "OFFICE", "14 23:30:00", "14 23:40:00"),        # on the excluded lower bound
        (2, "Coding", "OFFICE", "15 00:45:00", "15 00:50:00"),        # after as_of
        (3, "Coding", "OFFICE", "15 00:01:00", "15 00:08:00"),        # orphan department
        (2, "Leaving", "PARKING", "15 00:30:00", "15 00:31:00"),      # on the upper bound
        (1, "left", "PARKING", "15 00:28:00", "15 00:29:00"),         # the literal departure text
        (4, "Brainstorming", "MEETING_ROOM", "15 00:02:00", "15 00:06:00"),  # must not fan out
        (9, "Coding", "OFFICE", "15 00:03:00", "15 00:04:00"),        # no such employee
    ]
    landed = ts("2024-01-15 01:00:00")
    activity = spark.createDataFrame(
        [(e, e, a, loc, ts("2024-01-" + s), ts("2024-01-" + f), landed) for e, a, loc, s, f in rows], ACTIVITY_LOG)
    catalog = spark.createDataFrame(CATALOG, ACTION_CATALOG)
    return activity, staff, departments, catalog


EXPECTED = {
    DEFAULT: dict(rows=9, stats={"IT": 13, "Sales": 8}, minutes={1: 63, 2: 1, 4: 4},
                  departures={(1, ts("2024-01-15 00:29:00")), (2, ts("2024-01-15 00:31:00"))}),
    AS_WRITTEN: dict(rows=4, stats={"IT": 5, "Sales": 11}, minutes={1: 30, 2: 6, 4: 4}, departures=set()),
}


@pytest.mark.parametrize("profile", [DEFAULT, AS_WRITTEN])
def test_report_edge_cases(inputs, profile):
    report = activity_report(*inputs, as_of=AS_OF, hours=1, profile=profile)
    want = EXPECTED[profile]
    assert report.detail.count() == want["rows"]
    assert {r[0]: r[1] for r in stats_per_department(report.detail).collect()} == want["stats"]
    assert {r[0]: r[1] for r in working_minutes(report.detail).collect()} == want["minutes"]
    assert {(r[0], r[1]) for r in departures(report.detail).collect()} == want["departures"]


def test_events_carrying_their_department(inputs, spark):
    from pyspark.sql import functions as F

    from workpulse.plans.enrich import enrich

    activity, staff, departments, catalog = inputs
    with_dept = activity.withColumn("department_id", F.when(F.col("employees_id") == 2, 3).otherwise(1).cast("long"))
    enriched = enrich(with_dept, staff, departments, catalog, event_department=True)
    assert enriched.count() == activity.count()
    assert {r[0] for r in enriched.select("department_name").distinct().collect()} == {"IT", "Sales"}


def test_after_hours_work_cuts_at_midnight(inputs, spark):
    from workpulse.plans.workload import after_hours_work

    _, staff, departments, catalog = inputs
    landed = ts("2024-01-20 00:00:00")
    # Made-up work rows: one crosses midnight, one sits inside office hours.
    activity = spark.createDataFrame([
        (1, 1, "Coding", "OFFICE", ts("2024-01-15 17:30:00"), ts("2024-01-16 08:30:00"), landed),
        (1, 1, "Testing", "OFFICE", ts("2024-01-16 09:00:00"), ts("2024-01-16 10:00:00"), landed),
        (2, 2, "Eating", "KITCHEN", ts("2024-01-16 20:00:00"), ts("2024-01-16 21:00:00"), landed),  # not work
    ], ACTIVITY_LOG)
    got = {(r[0], r[1].isoformat()): (r[2], r[3]) for r in after_hours_work(activity, staff, departments, catalog).collect()}
    assert got == {(1, "2024-01-15"): (6.5 * 3600, 6 * 3600), (1, "2024-01-16"): (9.5 * 3600, 8 * 3600)}
