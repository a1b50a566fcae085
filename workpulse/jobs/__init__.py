"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the project's tables (``activity_log``,
``staff``, ``departments``, ``action_catalog``, ...), one Parquet table per
name.  Jobs apply the library's session settings, read what they need and
call the operators with their default parameters.  Jobs that write (sinks,
refreshes, streams) write under a fresh folder in the session's checkpoint
directory and return what they read back.

Some jobs have reference SQL beside them (``<job>.sql`` in this folder): the
same result stated in plain SQL over tables registered as views under their
names.  The test suite runs that SQL in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources
from string import Template

# The clock used by the windowed jobs when run without arguments: the first
# hourly run after the curated tables were last refreshed.
DEFAULT_AS_OF = "2024-03-29 01:00:00"
DEFAULT_HOURS = 1
DEFAULT_TOP_K = 3

# A curated table is bootstrapped from the first window of the lake: the
# first landing day.
BOOTSTRAP_AS_OF = "2024-03-02 00:00:00"
BOOTSTRAP_HOURS = 24

JOB_PARAMETERS = {
    "bootstrap_curated_activity": {"AS_OF": BOOTSTRAP_AS_OF, "HOURS": BOOTSTRAP_HOURS},
    "bootstrap_curated_staff": {"AS_OF": BOOTSTRAP_AS_OF, "HOURS": BOOTSTRAP_HOURS},
}


def reference_sql(job: str) -> str:
    """Reference SQL of ``job`` with the job's default parameters filled in."""
    text = resources.files(__package__).joinpath(f"{job}.sql").read_text()
    params = {"AS_OF": DEFAULT_AS_OF, "HOURS": DEFAULT_HOURS, "TOP_K": DEFAULT_TOP_K}
    params.update(JOB_PARAMETERS.get(job, {}))
    return Template(text).safe_substitute(params)


def reference_sql_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
