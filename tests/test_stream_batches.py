"""Streams over several micro-batches, with late and out-of-order events.

The activity table is split into files by landing time and streamed one file
per micro-batch, so sessions and hourly totals must merge new events into
earlier results; the final state must equal the batch computation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import canonical_rows
from workpulse.operators.intervals import sessionize
from workpulse.operators.messages import first_delivery
from workpulse.plans.enrich import enrich, staff_dimension
from workpulse.schemas import ACTIVITY_LOG, MESSAGES
from workpulse.session import scratch_path
from workpulse.sources.tables import read_table
from workpulse.streaming import aggregates, sessions
from workpulse.streaming.changelog import latest_view, run_to_end, write_changelog

PARTS = 4


def split_by_landing(spark, df, time_col):
    """Write ``df`` as PARTS files, one write per landing-time quartile."""
    folder = scratch_path(spark, "test_landed_parts")
    micros = df.select(F.unix_micros(F.col(time_col)).alias("_us"))
    bounds = micros.approxQuantile("_us", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None, *[F.lit(b) for b in bounds], None]
    for i in range(PARTS):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros(F.col(time_col)) >= lo)
        if hi is not None:
            cond = cond & (F.unix_micros(F.col(time_col)) < hi)
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_sessions_over_many_batches_equal_batch_sessions(spark, small):
    activity = read_table(spark, small, "activity_log")
    folder = split_by_landing(spark, activity, "landed_at")
    stream = spark.readStream.schema(ACTIVITY_LOG).option("maxFilesPerTrigger", 1).parquet(folder)
    path = scratch_path(spark, "test_sessions_multi")
    query = sessions.start_sessions(stream, path, f"{path}_ckpt")
    run_to_end(query)
    assert query.lastProgress is not None and query.lastProgress["batchId"] >= PARTS - 1
    got = canonical_rows(sessions.current_sessions(spark, path).collect())
    want = canonical_rows(sessionize(activity).collect())
    assert got == want


def test_hourly_totals_over_many_batches_equal_batch_totals(spark, small):
    activity, staff, departments, catalog = (read_table(spark, small, n) for n in
                                             ("activity_log", "staff", "departments", "action_catalog"))
    folder = split_by_landing(spark, activity, "landed_at")
    stream = spark.readStream.schema(ACTIVITY_LOG).option("maxFilesPerTrigger", 1).parquet(folder)
    dims = staff_dimension(staff, departments)
    path = scratch_path(spark, "test_hourly_multi")
    run_to_end(write_changelog(aggregates.hourly_department_complexity(stream, dims, catalog), path, f"{path}_ckpt"))
    got = latest_view(spark, path, ["window_start", "department_name"]).select(
        "window_start", "window_end", "department_name", "total_complexity")
    enriched = enrich(activity, staff, departments, catalog)
    want = (enriched.groupBy(F.window("start_date", "1 hour").alias("w"), "department_name")
            .agg(F.sum("complexity").cast("bigint").alias("total_complexity"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "department_name", "total_complexity"))
    assert canonical_rows(got.collect()) == canonical_rows(want.collect())


def test_dedupe_over_many_batches_keeps_the_first_delivery(spark, small):
    messages = read_table(spark, small, "activity_messages")
    folder = split_by_landing(spark, messages, "published_at")
    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)
    path = scratch_path(spark, "test_dedupe_multi")
    run_to_end(write_changelog(first_delivery(stream), path, f"{path}_ckpt"))
    got = latest_view(spark, path, ["topic", "msg_key", "payload"]).select(*first_delivery(messages).columns)
    assert canonical_rows(got.collect()) == canonical_rows(first_delivery(messages).collect())


def test_sessions_resume_after_a_restart(spark, small):
    activity = read_table(spark, small, "activity_log")
    cut = activity.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    folder = scratch_path(spark, "test_sessions_restart_input")
    activity.where(F.unix_micros("landed_at") < cut).coalesce(1).write.parquet(folder)
    path = scratch_path(spark, "test_sessions_restart")

    def run():
        stream = spark.readStream.schema(ACTIVITY_LOG).option("maxFilesPerTrigger", 1).parquet(folder)
        run_to_end(sessions.start_sessions(stream, path, f"{path}_ckpt"))

    run()
    first = canonical_rows(sessions.current_sessions(spark, path).collect())
    assert first == canonical_rows(sessionize(activity.where(F.unix_micros("landed_at") < cut)).collect())
    activity.where(F.unix_micros("landed_at") >= cut).coalesce(1).write.mode("append").parquet(folder)
    run()
    assert canonical_rows(sessions.current_sessions(spark, path).collect()) == canonical_rows(
        sessionize(activity).collect())


def test_compacted_changelog_reads_the_same_as_the_full_log(spark, small):
    from workpulse.streaming.changelog import compact_changelog

    messages = read_table(spark, small, "activity_messages")
    folder = split_by_landing(spark, messages, "published_at")
    path = scratch_path(spark, "test_compact")

    def run(max_batches_folder):
        stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(max_batches_folder)
        run_to_end(write_changelog(first_delivery(stream), path, f"{path}_ckpt"))

    run(folder)
    keys = ["topic", "msg_key", "payload"]
    base = scratch_path(spark, "test_compact_base")
    since = compact_changelog(spark, path, keys, base)
    assert since >= PARTS - 1
    # More records arrive after the compaction: a repeat of the earliest file's rows.
    messages.limit(50).coalesce(1).write.mode("append").parquet(folder)
    run(folder)
    full = latest_view(spark, path, keys)
    compacted = latest_view(spark, path, keys, base=base, since_batch=since).select(*full.columns)
    assert canonical_rows(full.collect()) == canonical_rows(compacted.collect())


def test_sessions_continue_from_a_compacted_base(spark, small):
    activity = read_table(spark, small, "activity_log")
    cut = activity.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    folder = scratch_path(spark, "test_sessions_compact_input")
    activity.where(F.unix_micros("landed_at") < cut).coalesce(1).write.parquet(folder)
    path = scratch_path(spark, "test_sessions_compact")

    def run(**kw):
        stream = spark.readStream.schema(ACTIVITY_LOG).option("maxFilesPerTrigger", 1).parquet(folder)
        run_to_end(sessions.start_sessions(stream, path, f"{path}_ckpt", **kw))

    run()
    base = scratch_path(spark, "test_sessions_base")
    since = sessions.compact_sessions(spark, path, base)
    activity.where(F.unix_micros("landed_at") >= cut).coalesce(1).write.mode("append").parquet(folder)
    run(base=base, since_batch=since)
    got = sessions.current_sessions(spark, path, base=base, since_batch=since)
    assert canonical_rows(got.collect()) == canonical_rows(sessionize(activity).collect())


def test_folder_stream_reads_every_file(spark, small):
    from workpulse.streaming.sources import stream_folder

    activity = read_table(spark, small, "activity_log")
    folder = split_by_landing(spark, activity, "landed_at")
    out = scratch_path(spark, "test_folder_stream")
    query = (stream_folder(spark, folder, "activity_log", max_files_per_trigger=2).writeStream
             .format("parquet").option("checkpointLocation", f"{out}_ckpt").trigger(availableNow=True).start(out))
    run_to_end(query)
    assert canonical_rows(spark.read.schema(ACTIVITY_LOG).parquet(out).collect()) == canonical_rows(activity.collect())


def test_a_batch_touches_only_its_own_days(spark):
    path = scratch_path(spark, "session_days")
    at = lambda text: dt.datetime.fromisoformat(f"2024-03-{text}")
    spark.createDataFrame([], sessions.SESSION_PARTS).write.partitionBy(*sessions.FOLDERS).parquet(path)
    write, seen = sessions.session_batch_writer(path, 30), []
    batches = [["01 23:50", "02 00:15", "02 23:30", "05 10:00"], ["03 00:00", "02 00:45"], ["02 23:31"], ["05 10:29", "05 10:59", "01 23:20"]]
    for number, times in enumerate(batches):
        seen += map(at, times)
        events = lambda values: spark.createDataFrame([(i, value) for i in (1, 17) for value in values], "employees_id long, start_date timestamp")
        write(events([at(text) for text in times]), number)
        log = spark.read.parquet(path).where(F.col("batch_id") == number)
        covered = {day for text in times for day in (at(text).date(), (at(text) + dt.timedelta(minutes=30, microseconds=-1)).date())}
        assert {row["day"] for row in log.select("day").distinct().collect()} == covered
        assert canonical_rows(sessions.current_sessions(spark, path).collect()) == canonical_rows(sessionize(events(seen)).collect())
