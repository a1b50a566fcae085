"""Tables stored as a folder of part files give every stream the rows of a single file."""

from __future__ import annotations

import os

import pytest

from tests.compare import canonical_rows
from workpulse.jobs import streams
from workpulse.session import scratch_path

TABLES = ("departments", "job_titles", "action_catalog", "staff", "curated_staff",
          "activity_log", "curated_activity", "activity_messages")


@pytest.fixture(scope="module")
def parts(spark, small):
    """The small tables, each as a folder of four part files."""
    root = scratch_path(spark, "part-files")
    for name in TABLES:
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(4).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    streams.departure_alerts_stream, streams.activity_sessions_stream, streams.hourly_department_complexity_stream,
    streams.streaming_dedupe_messages])
def test_streams_read_part_files(spark, small, parts, job):
    single = canonical_rows(job(spark, small).collect())
    assert single and canonical_rows(job(spark, parts).collect()) == single
