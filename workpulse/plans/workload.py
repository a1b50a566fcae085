"""Department and employee workload reports, aggregated before the staff join.

Every measure here (event counts, complexity and minute sums, distinct
employees) can be computed per employee first: events are classified
against the broadcast taxonomy without a shuffle, aggregated per employee
(and day, hour or category) with map-side combining, and only those partial
rows are joined to the staff dimension and rolled up by department.  The
shuffle then carries one row per employee and key instead of every event,
and an employee with a third of all events collapses to a handful of rows
before it.  The results equal aggregating the enriched events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.time import hour_start, utc_day
from workpulse.operators.aggregates import CATEGORIES, top_k_with_ties
from workpulse.operators.staff import current_department, join_busy_staff
from workpulse.operators.taxonomy import DEFAULT, activity_taxonomy, classify
from workpulse.plans.enrich import staff_dimension, with_duration


def classified_events(activity: DataFrame, catalog: DataFrame, profile: str = DEFAULT) -> DataFrame:
    """Events with category, complexity and duration; no shuffle involved."""
    how = "left" if profile == DEFAULT else "inner"
    events = activity.select("employees_id", "action", "start_date", "end_date")
    return with_duration(classify(events, activity_taxonomy(catalog, profile), how))


def _with_departments(partials: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    return partials.join(staff_dimension(staff, departments), "employees_id", "inner")


def _known_employees(partials: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Keep partial rows of employees with a current record in an existing department.

    An inner join with the one-row-per-employee dimension rather than a
    semi join: the optimizer would push a semi join below the aggregate and
    shuffle every event again.
    """
    ids = staff_dimension(staff, departments).select("employees_id")
    return partials.join(ids, "employees_id", "inner")


def _sum(col: str) -> F.Column:
    return F.sum(col).cast("bigint")


def department_complexity(activity, staff, departments, catalog, profile: str = DEFAULT) -> DataFrame:
    """``(department_name, total_complexity)`` over the given events."""
    per_employee = (classified_events(activity, catalog, profile).groupBy("employees_id")
                    .agg(_sum("complexity").alias("c")))
    return (_with_departments(per_employee, staff, departments).groupBy("department_name")
            .agg(_sum("c").alias("total_complexity")))


def work_minutes(activity, staff, departments, catalog, profile: str = DEFAULT) -> DataFrame:
    """``(employees_id, total_minutes)`` of work over the given events."""
    per_employee = (classified_events(activity, catalog, profile).where(F.col("category") == "work")
                    .groupBy("employees_id").agg(_sum("duration_minutes").alias("total_minutes")))
    return _known_employees(per_employee, staff, departments)


def daily_department_complexity(activity, staff, departments, catalog) -> DataFrame:
    """Events and complexity per UTC day and department."""
    partial = (classified_events(activity, catalog)
               .groupBy("employees_id", utc_day(F.col("start_date")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), _sum("complexity").alias("c")))
    return (_with_departments(partial, staff, departments).groupBy("day", "department_name")
            .agg(_sum("n").alias("events"), _sum("c").alias("total_complexity")))


def daily_work_minutes(activity, staff, departments, catalog) -> DataFrame:
    """Work minutes per employee and UTC day."""
    partial = (classified_events(activity, catalog).where(F.col("category") == "work")
               .groupBy("employees_id", utc_day(F.col("start_date")).alias("day"))
               .agg(_sum("duration_minutes").alias("total_minutes")))
    return _known_employees(partial, staff, departments)


def employee_activity_profile(activity, staff, departments, catalog) -> DataFrame:
    """Per employee: events, distinct actions and minutes per category."""
    per_category = [
        F.coalesce(F.sum(F.when(F.col("category") == c, F.col("duration_minutes"))), F.lit(0))
        .cast("bigint").alias(f"{c}_minutes")
        for c in CATEGORIES
    ]
    profile = classified_events(activity, catalog).groupBy("employees_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("action").alias("distinct_actions"), *per_category)
    return _known_employees(profile, staff, departments)


def category_minutes_per_department(activity, staff, departments, catalog) -> DataFrame:
    """Minutes per department and category with the category's share of the department."""
    partial = (classified_events(activity, catalog).groupBy("employees_id", "category")
               .agg(_sum("duration_minutes").alias("m")))
    per = (_with_departments(partial, staff, departments).groupBy("department_name", "category")
           .agg(F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("minutes")))
    total = F.sum("minutes").over(Window.partitionBy("department_name"))
    return per.withColumn("share", F.when(total != 0, F.col("minutes") / total).cast("double"))


def department_category_rollup(activity, staff, departments, catalog) -> DataFrame:
    """Events and complexity by (department, category), department, and overall."""
    partial = (classified_events(activity, catalog).groupBy("employees_id", "category")
               .agg(F.count(F.lit(1)).alias("n"), _sum("complexity").alias("c")))
    return (_with_departments(partial, staff, departments).rollup("department_name", "category")
            .agg(_sum("n").alias("events"), _sum("c").alias("total_complexity")))


def top_workers_per_department(activity, staff, departments, catalog, k: int = 3) -> DataFrame:
    """The ``k`` employees with the most work minutes per department, ties kept."""
    per_employee = (classified_events(activity, catalog).where(F.col("category") == "work")
                    .groupBy("employees_id").agg(_sum("duration_minutes").alias("total_minutes"))
                    .where(F.col("total_minutes").isNotNull()))
    totals = _with_departments(per_employee, staff, departments).select(
        "department_name", "employees_id", "total_minutes")
    return top_k_with_ties(totals, ["department_name"], "total_minutes", k, "employees_id").select(
        "department_name", "employees_id", "total_minutes", "rank")


def approx_active_staff_hourly(activity, staff, departments, catalog, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active employees per UTC hour and department.

    Events are first reduced to distinct (employee, hour) pairs; the
    HyperLogLog++ sketch then runs on those after the department join.
    """
    pairs = (classified_events(activity, catalog)
             .select("employees_id", hour_start(F.col("start_date")).alias("hour_start")).distinct())
    return (_with_departments(pairs, staff, departments).groupBy("hour_start", "department_name")
            .agg(F.approx_count_distinct("employees_id", rsd).alias("active_employees")))


def weekly_department_workload(activity, staff, departments, catalog) -> DataFrame:
    """Events, complexity and work minutes per department and ISO week, with the
    change against the week before; null where the department has no data for that week."""
    week = F.date_trunc("week", F.col("start_date")).cast("date").alias("week_start")
    partial = (classified_events(activity, catalog).groupBy("employees_id", week)
               .agg(F.count(F.lit(1)).alias("n"), _sum("complexity").alias("c"),
                    F.sum(F.when(F.col("category") == "work", F.col("duration_minutes"))).cast("bigint").alias("w")))
    weekly = (_with_departments(partial, staff, departments).groupBy("department_name", "week_start")
              .agg(_sum("n").alias("events"), _sum("c").alias("total_complexity"), _sum("w").alias("work_minutes")))
    w = Window.partitionBy("department_name").orderBy("week_start")
    follows = F.date_add(F.lag("week_start").over(w), 7) == F.col("week_start")
    return weekly.select(
        "department_name", "week_start", "events", "total_complexity", "work_minutes",
        F.when(follows, F.col("total_complexity") - F.lag("total_complexity").over(w)).alias("complexity_change"),
        F.when(follows, F.col("work_minutes") - F.lag("work_minutes").over(w)).alias("work_minutes_change"),
    )


def after_hours_work(activity, staff, departments, catalog, office_start_hour: int = 8,
                     office_end_hour: int = 18) -> DataFrame:
    """Work seconds per employee and UTC day, and how many fall outside office hours.

    Each positive-length work interval ``[start, end)`` is cut at UTC
    midnights; every piece counts towards its own day, and the part outside
    ``[office_start_hour, office_end_hour)`` of that day is after-hours.
    Overlapping intervals count separately, as in the working-hours report.
    Pieces are summed per employee and day before the check that the
    employee has a current record in an existing department.
    """
    day_us = 86_400_000_000
    hour_us = 3_600_000_000
    work = (classified_events(activity, catalog).where(F.col("category") == "work")
            .where(F.col("end_date").isNotNull() & (F.col("end_date") > F.col("start_date")))
            .select("employees_id", F.unix_micros("start_date").alias("s"), F.unix_micros("end_date").alias("e")))
    first_day = F.floor(F.col("s") / F.lit(day_us))
    last_day = F.floor((F.col("e") - 1) / F.lit(day_us))
    pieces = work.select("employees_id", "s", "e",
                         F.explode(F.sequence(first_day, last_day)).alias("d"))
    day_start = F.col("d") * F.lit(day_us)
    lo = F.greatest(F.col("s"), day_start)
    hi = F.least(F.col("e"), day_start + F.lit(day_us))
    office_lo = day_start + F.lit(office_start_hour * hour_us)
    office_hi = day_start + F.lit(office_end_hour * hour_us)
    inside = F.greatest(F.lit(0), F.least(hi, office_hi) - F.greatest(lo, office_lo))
    per_day = (pieces.select("employees_id", F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
                             (hi - lo).alias("span"), (hi - lo - inside).alias("outside"))
               .groupBy("employees_id", "day")
               .agg(F.floor(F.sum("span") / F.lit(1_000_000)).cast("bigint").alias("work_seconds"),
                    F.floor(F.sum("outside") / F.lit(1_000_000)).cast("bigint").alias("after_hours_seconds")))
    return _known_employees(per_day, staff, departments)


def after_hours_work_local(activity: DataFrame, staff: DataFrame, catalog: DataFrame, time_zones: DataFrame,
                           office_start_hour: int = 8, office_end_hour: int = 18) -> DataFrame:
    """Work seconds per employee and local day, and how many fall outside office hours there.

    Intervals are cut at the midnights of the time zone of the employee's
    current department.  Seconds are elapsed time, so clock changes neither add
    nor remove any.  Employees without a department or time zone are left out.
    """
    zones = current_department(staff).join(F.broadcast(time_zones), "department_id") \
        .select(F.col("id").alias("employees_id"), "time_zone")
    at_work = catalog.where("category = 'work'").select("action").distinct()
    work = activity.where("end_date > start_date").join(F.broadcast(at_work), "action", "left_semi") \
        .select("employees_id", "start_date", "end_date")
    last_instant = F.timestamp_micros(F.unix_micros("end_date") - 1)
    days = F.sequence(*[F.to_date(F.from_utc_timestamp(at, F.col("time_zone"))) for at in (F.col("start_date"), last_instant)])
    pieces = join_busy_staff(work, zones).withColumn("day", F.explode(days))

    def local(day: Column, hour: int = 0) -> Column:
        return F.unix_micros(F.to_utc_timestamp(day.cast("timestamp") + F.make_dt_interval(hours=F.lit(hour)), F.col("time_zone")))

    low = F.greatest(F.unix_micros("start_date"), local(F.col("day")))
    high = F.least(F.unix_micros("end_date"), local(F.date_add("day", 1)))
    inside = F.greatest(F.lit(0), F.least(high, local(F.col("day"), office_end_hour)) - F.greatest(low, local(F.col("day"), office_start_hour)))
    return pieces.select("employees_id", "day", (high - low).alias("span"), (high - low - inside).alias("outside")) \
        .groupBy("employees_id", "day").agg((F.sum("span") / 1e6).alias("work_seconds"), (F.sum("outside") / 1e6).alias("after_hours_seconds"))
