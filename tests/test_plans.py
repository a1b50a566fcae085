"""Physical plans: pushed filters, pruned partitions and columns, broadcasts, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from workpulse.jobs import intervals, quality, reports, staff, topics
from workpulse.operators.windows import trailing_window
from workpulse.plans import refresh
from workpulse.session import scratch_path
from workpulse.sources.lake import scan_days
from workpulse.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_window_filter_reaches_the_scan(spark, small):
    plan = plan_text(trailing_window(read_table(spark, small, "activity_log"), "2024-03-29 01:00:00", 1))
    assert "PushedFilters" in plan and "GreaterThan(start_date" in plan and "LessThanOrEqual(start_date" in plan


def test_day_scan_prunes_partitions(spark, small):
    path = scratch_path(spark, "test_scan_days")
    refresh.append_activity(read_table(spark, small, "curated_activity"), path)
    df = scan_days(spark, path, "2024-03-20", "2024-03-22")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(start_date_day" in plan
    assert {r[0].isoformat() for r in df.select("start_date_day").distinct().collect()} <= {
        "2024-03-20", "2024-03-21", "2024-03-22"}


def test_enrichment_broadcasts_dimensions_and_prunes_columns(spark, small):
    plan = plan_text(reports.department_complexity(spark, small))
    assert plan.count("BroadcastExchange") >= 2
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "action" in line and "start_date" in line]
    assert scan and all("landed_at" not in line for line in scan)


@pytest.mark.parametrize("job", [
    reports.enrich_activity, reports.department_complexity, reports.employee_activity_profile,
    reports.top_workers_per_department, staff.current_staff, staff.title_department_mismatch,
    quality.activity_quality_summary, quality.unknown_action_report, topics.decode_activity_messages,
    topics.dedupe_redelivered_messages, intervals.merged_busy_intervals, intervals.peak_concurrency_per_location,
    intervals.overlapping_activity_counts, intervals.shift_lengths,
])
def test_no_python_in_the_plan(spark, small, job):
    plan = plan_text(job(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_window_over_day_folders_prunes_partitions(spark, small):
    path = scratch_path(spark, "test_window_days")
    refresh.append_activity(read_table(spark, small, "curated_activity"), path)
    df = trailing_window(refresh.read_curated_activity(spark, path), "2024-03-20 01:00:00", 2)
    assert "PartitionFilters: [isnotnull(start_date_day" in plan_text(df)
    full = refresh.read_curated_activity(spark, path)
    assert df.count() == full.where("start_date > timestamp'2024-03-19 23:00:00' "
                                    "and start_date <= timestamp'2024-03-20 01:00:00'").count()


@pytest.mark.parametrize("job", [reports.daily_department_complexity, reports.department_category_rollup,
                                 reports.employee_activity_profile, reports.daily_work_minutes])
def test_workload_reports_aggregate_per_employee_before_the_staff_join(spark, small, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            job(spark, small).explain()
        plan = out.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    join_at = plan.find("Join [employees_id")
    partial = plan.find("HashAggregate(keys=[employees_id")
    # In the printed tree the per-employee aggregate appears after (below) the staff join.
    assert partial != -1 and join_at != -1 and partial > join_at


def test_target_row_stays_on_a_tie(spark):
    import datetime as dt

    from workpulse.operators.staff import upsert_current
    from workpulse.schemas import STAFF_COLUMNS

    kinds = {"id": "long", "department_id": "long", "created_at": "timestamp"}
    schema = ", ".join(f"{name} {kinds.get(name, 'string')}" for name in STAFF_COLUMNS)

    def row(key, name, day):
        given = {"id": key, "department_id": 1, "created_at": dt.datetime(2024, 1, day), "full_name": name}
        return tuple(given.get(column, "-") for column in STAFF_COLUMNS)

    target = spark.createDataFrame([row(1, "a", 1), row(2, "a", 1)], schema)
    source = spark.createDataFrame([row(1, "b", 1), row(2, "b", 2), row(3, "b", 1)], schema)
    found = {r["id"]: r["full_name"] for r in upsert_current(target, source).collect()}
    assert found == {1: "a", 2: "b", 3: "b"}


def test_busy_employee_is_spread_and_kept_whole(spark, small):
    from pyspark.sql import functions as F

    from workpulse.operators.staff import attach_department, join_staff, salted
    from workpulse.sources.tables import read_table

    events = read_table(spark, small, "activity_log")
    dims = spark.createDataFrame([(17, 1, "x")], "employees_id long, department_id long, department_name string")
    plain = events.join(dims, "employees_id")
    spread = join_staff(events, salted(dims))
    assert spread.count() == plain.count() and spread.columns == plain.columns
    assert events.select(F.pmod(F.xxhash64(*events.columns), F.lit(8))).distinct().count() == 8
    assert attach_department(events, read_table(spark, small, "staff"), read_table(spark, small, "departments")).count() > 0
