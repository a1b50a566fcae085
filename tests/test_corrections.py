"""Published hourly totals after late events: the report and both indexes against plain sums."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from workpulse.functions.time import hour_end
from workpulse.plans import corrections
from workpulse.plans.report import DEPARTMENT_INDEX, WORKING_HOURS_INDEX
from workpulse.session import scratch_path
from workpulse.sinks.index import IndexSink, current_documents, read_index, replace_documents, write_index
from workpulse.sources.tables import read_table

HOUR = dt.timedelta(hours=1)
DEPARTMENT_DOCUMENT = "department_name string, total_complexity long, window_start timestamp, window_end timestamp"
EMPLOYEE_DOCUMENT = "employees_id long, total_minutes long, window_start timestamp, window_end timestamp"


def total(values):
    values = [value for value in values if value is not None]
    return sum(values) if values else None


def documents(spark, sink, index, schema):
    from pyspark.sql.types import _parse_datatype_string

    rows = current_documents(spark, index, sink, _parse_datatype_string(schema)).drop("_doc_id", "_revision").collect()
    found = {(row["window_start"], row[0]): row[1] for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_late_events_correct_both_indexes(spark, scale, request):
    root = request.getfixturevalue(scale)
    tables = [read_table(spark, root, name) for name in ("activity_log", "staff", "departments", "action_catalog")]
    activity, staff, departments, catalog = (table.collect() for table in tables)
    names = {row["id"]: row["name"] for row in departments}
    current = {}
    for row in staff:
        current[row["id"]] = max(current.get(row["id"], (row["created_at"], row["department_id"])), (row["created_at"], row["department_id"]))
    actions = {row["action"]: row for row in catalog}
    by_department, by_employee = defaultdict(list), defaultdict(list)
    for row in activity:
        name = names.get(current.get(row["employees_id"], (None, None))[1])
        if name is None:
            continue
        start, action = row["start_date"], actions.get(row["action"])
        at = start.replace(minute=0, second=0, microsecond=0)
        at += HOUR if at < start else 0 * HOUR
        by_department[at, name].append((row["landed_at"] > at, action and action["complexity"]))
        if action and action["category"] == "work":
            by_employee[at, row["employees_id"]].append(row)
    late_hours = {at for (at, _), rows in by_department.items() if any(late for late, _ in rows)}

    sink = IndexSink("files", scratch_path(spark, "test-corrections"))
    corrections.publish_hourly_totals(corrections.landed_in_time(tables[0]), *tables[1:], sink)
    found = corrections.correct_published_totals(*tables, sink).collect()
    expected = {key: (sum(late for late, _ in rows), total(c for late, c in rows if not late), total(c for _, c in rows))
                for key, rows in by_department.items() if any(late for late, _ in rows)}
    assert {tuple(row[:2]): tuple(row[2:]) for row in found} == expected

    # Hours without late events keep what was published, which is right for them.
    shown = documents(spark, sink, DEPARTMENT_INDEX, DEPARTMENT_DOCUMENT)
    assert shown == {(at - HOUR, name): total(c for _, c in rows) for (at, name), rows in by_department.items()}
    work = documents(spark, sink, WORKING_HOURS_INDEX, EMPLOYEE_DOCUMENT)
    assert work.keys() == {(at - HOUR, employee) for at, employee in by_employee}
    from workpulse.functions.time import duration_minutes

    minutes = tables[0].join(tables[3].where("category = 'work'").select("action"), "action").groupBy(
        (hour_end(F.col("start_date")) - F.expr("INTERVAL 1 HOUR")).alias("at"), "employees_id").agg(
        F.sum(duration_minutes(F.col("start_date"), F.col("end_date"))).alias("minutes")).collect()
    assert {key: value for key, value in {(r["at"], r["employees_id"]): r["minutes"] for r in minutes}.items() if key in work} == work
    assert late_hours

    files = spark.read.text([sink.index_path(index) for index in (DEPARTMENT_INDEX, WORKING_HOURS_INDEX)]).count()
    corrections.correct_published_totals(*tables, sink)
    assert spark.read.text([sink.index_path(index) for index in (DEPARTMENT_INDEX, WORKING_HOURS_INDEX)]).count() == files


def test_documents_are_replaced_and_retracted_within_their_scope(spark):
    sink, schema = IndexSink("files", scratch_path(spark, "test-replace")), "hour int, name string, total long"
    rows = lambda *values: spark.createDataFrame(list(values), schema)
    write_index(rows((1, "a", 1), (1, "b", None), (1, "c", 3), (2, "a", 9)), "totals", sink, id_cols=["hour", "name"])

    def shown():
        return sorted(tuple(row)[:3] for row in current_documents(spark, "totals", sink, rows().schema).select("hour", "name", "total").collect())

    done = replace_documents(rows((1, "a", 2), (1, "b", None), (1, "d", 4)), "totals", sink, ["hour", "name"], ["hour"])
    assert sorted(row["_retracted"] for row in done.collect()) == [False, False, True]
    assert shown() == [(1, "a", 2), (1, "b", None), (1, "d", 4), (2, "a", 9)]
    # A retracted document can come back.
    replace_documents(rows((1, "c", 5)), "totals", sink, ["hour", "name"], ["hour"])
    assert shown() == [(1, "c", 5), (2, "a", 9)]
    assert replace_documents(rows((1, "c", 5)), "totals", sink, ["hour", "name"], ["hour"]).count() == 0
    assert read_index(spark, "totals", sink, rows().schema).count() == 4 + 3 + 4
