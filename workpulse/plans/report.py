"""The trailing-window activity report and its publication to three indexes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from workpulse.functions.time import with_window_bounds
from workpulse.operators.aggregates import stats_per_department, working_minutes
from workpulse.operators.taxonomy import AS_WRITTEN, DEFAULT
from workpulse.operators.windows import trailing_window, trailing_window_as_written
from workpulse.plans.enrich import enrich
from workpulse.sinks.index import IndexSink, write_index

DETAIL_INDEX = "employees_activity"
DEPARTMENT_INDEX = "stats_per_department"
WORKING_HOURS_INDEX = "working_hours"


@dataclass(frozen=True)
class ActivityReport:
    """Detail rows and the two aggregates over one enriched window."""

    detail: DataFrame
    stats_per_department: DataFrame
    working_hours: DataFrame
    as_of: object = None
    hours: int = 1


def activity_report(activity: DataFrame, staff: DataFrame, departments: DataFrame, catalog: DataFrame,
                    as_of, hours: int = 1, profile: str = DEFAULT) -> ActivityReport:
    """Enrich one trailing window and derive both aggregates from it.

    ``as_of`` is resolved once by the caller, so all three outputs cover the
    same rows.
    """
    if profile == AS_WRITTEN:
        window = trailing_window_as_written(activity, as_of, hours)
    else:
        window = trailing_window(activity, as_of, hours)
    detail = enrich(window, staff, departments, catalog, profile)
    return ActivityReport(detail, stats_per_department(detail), working_minutes(detail), as_of, hours)


def publish_report(report: ActivityReport, sink: IndexSink) -> None:
    """Write the detail and both aggregates to their indexes.

    The enriched detail is persisted so the window is scanned and joined once
    for the three writes.  Aggregate documents carry the window bounds and
    use (window, key) as document id, so a replayed run overwrites rather
    than duplicates them on a search cluster.
    """
    detail = report.detail.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_index(detail, DETAIL_INDEX, sink)
        bounded = (lambda df: with_window_bounds(df, report.as_of, report.hours)) if report.as_of else (lambda df: df)
        key = ["window_start"] if report.as_of else []
        write_index(bounded(stats_per_department(detail)), DEPARTMENT_INDEX, sink,
                    id_cols=key + ["department_name"])
        write_index(bounded(working_minutes(detail)), WORKING_HOURS_INDEX, sink, id_cols=key + ["employees_id"])
    finally:
        detail.unpersist()
