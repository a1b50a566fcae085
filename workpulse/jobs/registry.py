"""Name-to-job lookup for command-line use and tests."""

from __future__ import annotations

from workpulse.jobs import intervals, lake, quality, reports, simulate, sinks, staff, streams, topics

JOB_MODULES = (reports, staff, quality, topics, lake, intervals, sinks, streams, simulate)


def _public_jobs(module) -> dict:
    return {
        name: fn for name, fn in vars(module).items()
        if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__
        and not name.startswith("stage_")
    }


JOBS = {name: fn for module in JOB_MODULES for name, fn in _public_jobs(module).items()}
