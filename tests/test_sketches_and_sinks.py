"""Jobs without reference SQL: sketches against exact answers, sinks by round trip."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from workpulse.functions.time import duration_minutes, hour_start
from workpulse.jobs import reports, sinks
from workpulse.plans.enrich import enrich
from workpulse.schemas import EVENT_COLUMNS, STAFF_COLUMNS
from workpulse.sources.tables import read_table


def test_approx_active_staff_within_five_percent(spark, medium):
    approx = reports.approx_active_staff_hourly(spark, medium)
    tables = [read_table(spark, medium, n) for n in ("activity_log", "staff", "departments", "action_catalog")]
    exact = (enrich(*tables).groupBy(hour_start(F.col("start_date")).alias("hour_start"), "department_name")
             .agg(F.count_distinct("employees_id").alias("exact")))
    joined = exact.join(approx, ["hour_start", "department_name"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("active_employees").isNull()).count() == 0
    off = joined.where(F.abs(F.col("active_employees") - F.col("exact"))
                       > F.greatest(F.lit(1.0), F.col("exact") * 0.05))
    assert off.count() == 0


def test_approx_quantiles_within_one_percent_rank(spark, medium):
    got = reports.approx_duration_quantiles(spark, medium)
    activity = read_table(spark, medium, "activity_log")
    catalog = read_table(spark, medium, "action_catalog")
    rows = (activity.join(catalog.select("action"), "action", "left_semi")
            .where(F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
            .select("action", duration_minutes(F.col("start_date"), F.col("end_date")).alias("d")))
    counts = rows.groupBy("action").agg(F.count(F.lit(1)).alias("events"))
    assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in got.select("action", "events").collect()}
    # Rank range of each value: [first position, last position] among the sorted durations.
    w = Window.partitionBy("action").orderBy("d")
    ranks = (rows.withColumn("pos", F.row_number().over(w))
             .groupBy("action", "d").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi")))
    for q, col in ((0.5, "p50"), (0.9, "p90")):
        check = (got.join(ranks, (got.action == ranks.action) & (got[col] == ranks.d))
                 .select(got.action, "events", "lo", "hi"))
        assert check.count() == got.count()
        bad = check.where((F.col("hi") < F.col("events") * (q - 0.01))
                          | (F.col("lo") > F.col("events") * (q + 0.01) + 1))
        assert bad.count() == 0


def test_published_activity_equals_complete_rows(spark, small):
    back = sinks.publish_activity_topic(spark, small)
    source = read_table(spark, small, "activity_log").select(*EVENT_COLUMNS).dropna()
    assert back.select("msg_key").distinct().count() == back.count()
    assert back.drop("msg_key").exceptAll(source).count() == 0
    assert source.exceptAll(back.drop("msg_key")).count() == 0


def test_published_staff_equals_complete_rows(spark, small):
    back = sinks.publish_staff_topic(spark, small)
    source = read_table(spark, small, "staff").select(*STAFF_COLUMNS).dropna()
    assert back.select("msg_key").distinct().count() == back.count()
    assert back.drop("msg_key").exceptAll(source).count() == 0 and source.exceptAll(back.drop("msg_key")).count() == 0


def test_index_documents_keep_null_fields(spark, small):
    from workpulse.session import scratch_path
    from workpulse.sinks.index import IndexSink, write_index

    df = spark.createDataFrame([(1, None), (2, "x")], "employees_id long, category string")
    sink = IndexSink("files", scratch_path(spark, "test_index"))
    write_index(df, "docs", sink)
    text = spark.read.text(sink.index_path("docs")).collect()
    assert any('"category":null' in r[0] for r in text)


def test_jobs_report_rejected_rows(spark, odd, caplog):
    for job, table, columns in ((sinks.export_activity_avro, "activity_log", EVENT_COLUMNS), (sinks.publish_activity_topic, "activity_log", EVENT_COLUMNS),
                                (sinks.publish_staff_topic, "staff", STAFF_COLUMNS)):
        caplog.clear()
        job(spark, odd)
        rows = read_table(spark, odd, table).select(*columns)
        whole = rows.dropna().count()
        assert f"{whole} r" in caplog.text and f"{rows.count() - whole} rejected" in caplog.text


def test_history_keeps_events_without_an_employee(spark, small):
    from workpulse.operators.movement import with_record_in_force

    events = read_table(spark, small, "activity_log").limit(5)
    events = events.unionByName(events.withColumn("employees_id", F.lit(None).cast("long")).limit(2))
    found = with_record_in_force(events, read_table(spark, small, "staff"))
    assert found.count() == 7 and found.where("employees_id IS NULL AND in_force_since IS NULL").count() == 2
