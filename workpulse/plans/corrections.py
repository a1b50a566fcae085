"""Hourly totals of the whole history: published once, and corrected when late events arrive.

The report of an hour is published when the hour ends and holds what has
landed by then.  Events that land later change the totals of their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.functions.time import hour_end, one_hour
from workpulse.operators.taxonomy import activity_taxonomy, classify
from workpulse.plans.enrich import staff_dimension, with_duration
from workpulse.plans.report import DEPARTMENT_INDEX, WORKING_HOURS_INDEX
from workpulse.session import scratch_path
from workpulse.sinks.index import IndexSink, replace_documents, write_index

DEPARTMENT_KEY = ["window_start", "department_name"]
EMPLOYEE_KEY = ["window_start", "employees_id"]


def landed_in_time(activity: DataFrame) -> DataFrame:
    """Events that had landed when the report of their hour was published."""
    return activity.where(F.col("landed_at") <= hour_end(F.col("start_date")))


def hourly_totals(activity: DataFrame, staff: DataFrame, departments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sums per employee and report hour, with the employee's department; stored.

    Events are summed before the staff join, so an employee with very many
    events brings one row for each hour.  Events of unknown employees or
    departments are left out.
    """
    at = hour_end(F.col("start_date"))
    events = with_duration(classify(activity.select("employees_id", "action", "start_date", "end_date", "landed_at"), activity_taxonomy(catalog)))
    late, work = F.col("landed_at") > at, F.col("category") == "work"
    sums = events.groupBy("employees_id", at.alias("report_at")).agg(
        F.count_if(late).alias("late_events"), F.sum("complexity").alias("total_complexity"),
        F.sum(F.when(~late, F.col("complexity"))).alias("published_complexity"),
        F.count_if(work).alias("work_events"), F.sum(F.when(work, F.col("duration_minutes"))).alias("total_minutes"))
    path = scratch_path(activity.sparkSession, "hourly-totals")
    sums.join(staff_dimension(staff, departments), "employees_id").write.parquet(path)
    return activity.sparkSession.read.parquet(path)


def department_documents(totals: DataFrame) -> DataFrame:
    """One document for each department and hour with events."""
    return totals.groupBy("department_name", "report_at").agg(F.sum("total_complexity").alias("total_complexity")).select(
        "department_name", "total_complexity", (F.col("report_at") - one_hour()).alias("window_start"), F.col("report_at").alias("window_end"))


def employee_documents(totals: DataFrame) -> DataFrame:
    """One document for each employee and hour with work."""
    return totals.where("work_events > 0").select(
        "employees_id", "total_minutes", (F.col("report_at") - one_hour()).alias("window_start"), F.col("report_at").alias("window_end"))


def publish_hourly_totals(activity: DataFrame, staff: DataFrame, departments: DataFrame, catalog: DataFrame, sink: IndexSink) -> None:
    """Publish department complexity and work minutes of every hour of ``activity`` at once."""
    totals = hourly_totals(activity, staff, departments, catalog)
    write_index(department_documents(totals), DEPARTMENT_INDEX, sink, id_cols=DEPARTMENT_KEY)
    write_index(employee_documents(totals), WORKING_HOURS_INDEX, sink, id_cols=EMPLOYEE_KEY)


def correct_published_totals(activity: DataFrame, staff: DataFrame, departments: DataFrame, catalog: DataFrame, sink: IndexSink) -> DataFrame:
    """Replace the documents of every hour that late events belong to, in both indexes.

    Documents that are right already are not written again.  Returns, for each
    hour and department with late events, how many there are and the
    complexity as published and in full.
    """
    totals = hourly_totals(activity, staff, departments, catalog)
    corrected = totals.join(totals.where("late_events > 0").select("report_at").distinct(), "report_at", "left_semi")
    replace_documents(department_documents(corrected), DEPARTMENT_INDEX, sink, DEPARTMENT_KEY, ["window_start"])
    replace_documents(employee_documents(corrected), WORKING_HOURS_INDEX, sink, EMPLOYEE_KEY, ["window_start"])
    return totals.groupBy("report_at", "department_name").agg(
        *[F.sum(name).alias(name) for name in ("late_events", "published_complexity", "total_complexity")]).where("late_events > 0")
