"""Report jobs: enrichment, windows and the aggregates the dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.jobs import DEFAULT_AS_OF, DEFAULT_HOURS, DEFAULT_TOP_K
from workpulse.jobs._io import tables
from workpulse.operators import aggregates as agg
from workpulse.operators.staff import attach_department as _attach_department
from workpulse.operators.taxonomy import AS_WRITTEN, activity_taxonomy as _taxonomy, classify
from workpulse.operators.windows import trailing_window as _window, trailing_window_as_written
from workpulse.plans import workload
from workpulse.plans.enrich import enrich, with_duration
from workpulse.schemas import ACTIVITY_LOG, EVENT_COLUMNS

ENRICH_TABLES = ("activity_log", "staff", "departments", "action_catalog")


def _enriched_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS,
                     profile: str = "default") -> DataFrame:
    activity, staff, departments, catalog = tables(spark, root, *ENRICH_TABLES)
    if profile == AS_WRITTEN:
        window = trailing_window_as_written(activity, as_of, hours)
    else:
        window = _window(activity, as_of, hours)
    return enrich(window, staff, departments, catalog, profile)


def _window_inputs(spark: SparkSession, root: str, as_of, hours, profile: str = "default"):
    activity, staff, departments, catalog = tables(spark, root, *ENRICH_TABLES)
    if profile == AS_WRITTEN:
        window = trailing_window_as_written(activity, as_of, hours)
    else:
        window = _window(activity, as_of, hours)
    return window, staff, departments, catalog


def _enriched_all(spark: SparkSession, root: str) -> DataFrame:
    activity, staff, departments, catalog = tables(spark, root, *ENRICH_TABLES)
    return enrich(activity, staff, departments, catalog)


def enrich_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every activity event with category, complexity, duration and department."""
    return _enriched_all(spark, root)


def activity_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each event's duration in minutes as the reports count it."""
    (activity,) = tables(spark, root, "activity_log")
    return with_duration(activity.select("employees_id", "start_date", "end_date"))


def classify_actions(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its taxonomy category and complexity ('unknown' if unlisted)."""
    activity, catalog = tables(spark, root, "activity_log", "action_catalog")
    return classify(activity.select(*EVENT_COLUMNS), _taxonomy(catalog)).select(
        *EVENT_COLUMNS, "activity", "category", "complexity")


def attach_department(spark: SparkSession, root: str) -> DataFrame:
    """Each event with the department of its employee's current record."""
    activity, staff, departments = tables(spark, root, "activity_log", "staff", "departments")
    return _attach_department(activity.select(*EVENT_COLUMNS), staff, departments).select(
        *EVENT_COLUMNS, "department_id", "department_name")


def trailing_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """Events started in ``(as_of - hours, as_of]``."""
    (activity,) = tables(spark, root, "activity_log")
    return _window(activity, as_of, hours).select(*ACTIVITY_LOG.fieldNames())


def trailing_window_inclusive(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              hours=DEFAULT_HOURS) -> DataFrame:
    """Events started in ``[as_of - hours, as_of]``, as the refresh selects them."""
    (activity,) = tables(spark, root, "activity_log")
    return _window(activity, as_of, hours, inclusive=True).select(*ACTIVITY_LOG.fieldNames())


def department_complexity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """Total complexity per department over the trailing window."""
    return workload.department_complexity(*_window_inputs(spark, root, as_of, hours))


def work_minutes_per_employee(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              hours=DEFAULT_HOURS) -> DataFrame:
    """Work minutes per employee over the trailing window."""
    return workload.work_minutes(*_window_inputs(spark, root, as_of, hours))


def departures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS) -> DataFrame:
    """Employees who left in the trailing window, with the time they left."""
    return agg.departures(_enriched_window(spark, root, as_of, hours))


def department_complexity_as_written(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                     hours=DEFAULT_HOURS) -> DataFrame:
    """Department complexity as the original job computed it."""
    return workload.department_complexity(*_window_inputs(spark, root, as_of, hours, AS_WRITTEN), profile=AS_WRITTEN)


def work_minutes_as_written(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            hours=DEFAULT_HOURS) -> DataFrame:
    """Work minutes per employee as the original job computed them."""
    return workload.work_minutes(*_window_inputs(spark, root, as_of, hours, AS_WRITTEN), profile=AS_WRITTEN)


def activity_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """The action taxonomy: activity, category, complexity."""
    (catalog,) = tables(spark, root, "action_catalog")
    return _taxonomy(catalog)


def daily_department_complexity(spark: SparkSession, root: str) -> DataFrame:
    """Events and complexity per department per UTC day, whole history."""
    return workload.daily_department_complexity(*tables(spark, root, *ENRICH_TABLES))


def daily_work_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Work minutes per employee per UTC day, whole history."""
    return workload.daily_work_minutes(*tables(spark, root, *ENRICH_TABLES))


def employee_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: events, distinct actions and minutes per category."""
    return workload.employee_activity_profile(*tables(spark, root, *ENRICH_TABLES))


def category_minutes_per_department(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per category within each department, with shares."""
    return workload.category_minutes_per_department(*tables(spark, root, *ENRICH_TABLES))


def department_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Complexity and events per department and category with subtotals."""
    return workload.department_category_rollup(*tables(spark, root, *ENRICH_TABLES))


def top_workers_per_department(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS,
                               k: int = DEFAULT_TOP_K) -> DataFrame:
    """The top ``k`` employees by work minutes per department in the window."""
    return workload.top_workers_per_department(*_window_inputs(spark, root, as_of, hours), k)


def hourly_location_starts(spark: SparkSession, root: str) -> DataFrame:
    """Events started and distinct employees per location per UTC hour."""
    (activity,) = tables(spark, root, "activity_log")
    return agg.hourly_location_starts(activity)


def daily_attendance(spark: SparkSession, root: str) -> DataFrame:
    """First arrival, last departure and events per employee per UTC day."""
    (activity,) = tables(spark, root, "activity_log")
    return agg.daily_attendance(activity)


def approx_active_staff_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active employees per department per UTC hour."""
    return workload.approx_active_staff_hourly(*tables(spark, root, *ENRICH_TABLES))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile duration per known action."""
    activity, catalog = tables(spark, root, "activity_log", "action_catalog")
    return agg.approx_duration_quantiles(activity, catalog)




# An example analyst question over the registered views: minutes and events
# per department and category.
ANALYST_QUERY = """
SELECT department_name, category, count(*) AS events, sum(duration_minutes) AS minutes
FROM employees_activity
GROUP BY department_name, category
"""


def sql_over_activity_views(spark: SparkSession, root: str, query: str = ANALYST_QUERY) -> DataFrame:
    """Analyst SQL over raw and enriched activity registered as views."""
    from workpulse.plans.views import register_activity_views, run_sql

    activity, staff, departments, catalog = tables(spark, root, *ENRICH_TABLES)
    register_activity_views(activity, staff, departments, catalog)
    return run_sql(spark, query)


def weekly_department_workload(spark: SparkSession, root: str) -> DataFrame:
    """Weekly complexity and work minutes per department with week-over-week change."""
    return workload.weekly_department_workload(*tables(spark, root, *ENRICH_TABLES))


def after_hours_work(spark: SparkSession, root: str) -> DataFrame:
    """Work seconds per employee and UTC day, and those outside 08:00-18:00 UTC."""
    return workload.after_hours_work(*tables(spark, root, *ENRICH_TABLES))


def after_hours_work_local(spark: SparkSession, root: str) -> DataFrame:
    """Work seconds per employee and local day, and those outside 08:00-18:00 in the department's time zone."""
    return workload.after_hours_work_local(*tables(spark, root, "activity_log", "staff", "action_catalog", "department_time_zones"))
