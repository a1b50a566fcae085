"""The command-line runner writes a job's result where it is told to."""

from __future__ import annotations

from workpulse.__main__ import main
from workpulse.jobs import reports
from workpulse.session import scratch_path


def test_run_writes_the_job_result(spark, small, capsys):
    assert main(["list"]) == 0
    assert "department_complexity:" in capsys.readouterr().out
    out = scratch_path(spark, "test_cli")
    assert main(["run", "department_complexity", small, out, "--as-of", "2024-03-20 12:00:00", "--hours", "48"]) == 0
    written = spark.read.parquet(out)
    expected = reports.department_complexity(spark, small, "2024-03-20 12:00:00", 48)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert written.count() > 0
