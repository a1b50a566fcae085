"""Streaming jobs: restarts neither lose nor repeat rows, and streams equal batch."""

from __future__ import annotations

from tests.compare import canonical_rows
from workpulse.functions.records import ACTIVITY_RECORD, split_valid
from workpulse.jobs import intervals as interval_jobs
from workpulse.jobs import streams
from workpulse.session import scratch_path
from workpulse.sinks.topics import Transport
from workpulse.sources.tables import read_table
from workpulse.streaming import topics
from workpulse.streaming.changelog import run_to_end
from workpulse.streaming.sources import stream_topic_records


def _alerts(spark, root, out):
    records = stream_topic_records(spark, Transport("files", root), [ACTIVITY_RECORD.topic])
    run_to_end(topics.start_file_sink(topics.departure_alerts(records, ACTIVITY_RECORD), out, f"{out}_ckpt"))
    return spark.read.parquet(out)


def test_restart_emits_no_duplicates(spark, small):
    out = scratch_path(spark, "test_alerts")
    first = canonical_rows(_alerts(spark, small, out).collect())
    again = canonical_rows(_alerts(spark, small, out).collect())
    assert first == again and len(first) > 0


def test_ingest_keeps_every_valid_message_and_quarantines_the_rest(spark, small):
    records = stream_topic_records(spark, Transport("files", small), [ACTIVITY_RECORD.topic])
    target = scratch_path(spark, "test_ingest")
    for q in topics.ingest(records, ACTIVITY_RECORD, target, f"{target}_q", f"{target}_ckpt", "start_date_day"):
        run_to_end(q)
    valid, rejected = split_valid(read_table(spark, small, "activity_messages"), ACTIVITY_RECORD)
    assert spark.read.parquet(target).count() == valid.count()
    assert spark.read.parquet(f"{target}_q").count() == rejected.count()


def test_session_stream_equals_batch_sessions(spark, small):
    assert (canonical_rows(streams.activity_sessions_stream(spark, small).collect())
            == canonical_rows(interval_jobs.activity_sessions(spark, small).collect()))


def test_watermark_closes_windows_only_behind_it(spark, small):
    closed = streams.watermarked_hourly_stats(spark, small)
    complete = streams.hourly_department_complexity_stream(spark, small)
    # Every emitted window is final, so it equals the unwatermarked total.
    missing = closed.exceptAll(complete.select(*closed.columns))
    assert missing.count() == 0
    assert closed.count() <= complete.count()


def test_landing_restart_adds_nothing_and_keeps_file_size(spark, small):
    from pyspark.sql import functions as F

    records = stream_topic_records(spark, Transport("files", small), [ACTIVITY_RECORD.topic])
    path = scratch_path(spark, "test_landing")

    def run():
        for q in topics.land(records, ACTIVITY_RECORD, path, f"{path}_q", f"{path}_ckpt", "start_date", "year", 100):
            run_to_end(q)
        return spark.read.parquet(path)

    first = run().count()
    landed = run()
    assert landed.count() == first
    per_file = landed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 100
    assert {str(r[0]) for r in landed.select("year").distinct().collect()} <= {"1970", "2024"}
