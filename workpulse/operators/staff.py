"""Staff dimension: current records, versions, department lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.schemas import STAFF_COLUMNS


def current_staff(staff: DataFrame) -> DataFrame:
    """One row per employee id: the record with the latest ``created_at``.

    Ties go to the larger ``department_id``; rows tied on both are exact
    duplicates in practice, and the struct ordering picks one of them
    deterministically.  This is a hash aggregate with map-side partial
    aggregation, so re-used or repeated ids never concentrate in one task.
    """
    record = F.struct(
        "created_at", "department_id", "full_name", "employee_position", "contact_info",
    )
    latest = staff.groupBy("id").agg(F.max(record).alias("r"))
    return latest.select(
        "id",
        F.col("r.full_name").alias("full_name"),
        F.col("r.employee_position").alias("employee_position"),
        F.col("r.contact_info").alias("contact_info"),
        F.col("r.department_id").alias("department_id"),
        F.col("r.created_at").alias("created_at"),
    )


def current_department(staff: DataFrame) -> DataFrame:
    """``(id, department_id)`` of each id's current record.

    The same choice as ``current_staff`` (latest ``created_at``, ties to the
    larger ``department_id``) but over the three columns it needs, so the
    text columns of staff are never read.
    """
    latest = staff.groupBy("id").agg(F.max(F.struct("created_at", "department_id")).alias("r"))
    return latest.select("id", F.col("r.department_id").alias("department_id"))


def department_names(departments: DataFrame) -> DataFrame:
    """``(id, department_name)``: the only department columns reports need."""
    return departments.select("id", F.col("name").alias("department_name"))


def staff_departments(current: DataFrame, departments: DataFrame) -> DataFrame:
    """``(employees_id, department_id, department_name)`` for current staff.

    Employees whose current department does not exist are dropped.  The
    department table is a small fixed dimension, so it is broadcast.
    """
    names = department_names(departments)
    return current.join(F.broadcast(names), current["department_id"] == names["id"], "inner").select(
        current["id"].alias("employees_id"), current["department_id"], names["department_name"],
    )


# Tasks that the events of one employee are spread over when a stream is joined, whose events cannot be counted first.
SALTS = 8


def salted(dims: DataFrame) -> DataFrame:
    """The staff dimension once for each salt, for ``join_staff``."""
    return dims.withColumn("_salt", F.explode(F.array(*map(F.lit, range(SALTS)))))


def join_staff(events: DataFrame, dims: DataFrame) -> DataFrame:
    """Join events to a staff dimension on ``employees_id``.

    With a salted dimension a busy employee's events go to several tasks.
    Adaptive execution cannot do that here: the dimension is an aggregate,
    whose partitions it does not copy.
    """
    if "_salt" not in dims.columns:
        return events.join(dims, "employees_id")
    spread = events.withColumn("_salt", F.pmod(F.xxhash64(*events.columns), F.lit(SALTS)).cast("int"))
    return spread.join(dims, ["employees_id", "_salt"]).drop("_salt")


# Events of one employee that a task of a shuffled join should get at most.
ROWS_PER_TASK = 1_000_000


def join_busy_staff(events: DataFrame, dims: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``join_staff`` for stored events, whatever share of them one employee has.

    Employees with more than ``rows_per_task`` events are counted first, and
    each is given tasks in proportion.  Only their staff rows are copied.
    There are at most all events / ``rows_per_task`` such employees (a million
    for 10^12 events), so that list is broadcast.
    """
    busy = F.broadcast(events.groupBy("employees_id").agg(F.count("*").alias("_events")).where(F.col("_events") > rows_per_task)
                       .select("employees_id", F.ceil(F.col("_events") / rows_per_task).cast("int").alias("_tasks")))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_tasks", F.lit(1)) - 1))
    return spread_events(events, busy).join(dims.join(busy, "employees_id", "left").withColumn("_task", copies).drop("_tasks"),
                                            ["employees_id", "_task"]).drop("_task")


def spread_events(events: DataFrame, busy: DataFrame) -> DataFrame:
    """Deal the events of ``busy(employees_id, _tasks)`` out evenly: ``_task`` from 0, 0 for all others."""
    task = F.pmod(F.xxhash64(*events.columns), F.col("_tasks")).cast("int")
    return events.join(busy, "employees_id", "left").withColumn("_task", F.coalesce(task, F.lit(0))).drop("_tasks")


def attach_department(activity: DataFrame, staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Add ``department_id`` and ``department_name`` via each employee's current record.

    Events of unknown employees, or of employees whose current department is
    unknown, are dropped.
    """
    return join_busy_staff(activity, staff_departments(current_department(staff), departments))


def staff_history_versions(staff: DataFrame) -> DataFrame:
    """Version history per id with validity ranges.

    Exact duplicate rows count once.  Versions are ordered by
    ``(created_at, department_id)``; ``valid_to`` is the next version's
    ``created_at``.  The per-id window holds one employee's versions, which
    grow with re-registrations of that id, not with activity.
    """
    versions = staff.select(*STAFF_COLUMNS).distinct()
    w = Window.partitionBy("id").orderBy("created_at", "department_id", "full_name",
                                         "employee_position", "contact_info")
    return versions.select(
        *STAFF_COLUMNS,
        F.row_number().over(w).cast("int").alias("version"),
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(w).alias("valid_to"),
    )


def department_headcount(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Current employees per department, including empty and unknown departments."""
    counts = current_department(staff).groupBy("department_id").agg(F.count(F.lit(1)).alias("headcount"))
    names = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department_name"))
    return names.join(counts, "department_id", "full_outer").select(
        "department_id", "department_name",
        F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount"),
    )


def title_department_mismatch(staff: DataFrame, departments: DataFrame, job_titles: DataFrame) -> DataFrame:
    """Current employees whose title is not one their department gives.

    Only departments that exist and give at least one title are checked.
    """
    current = current_staff(staff)
    titles = (departments.select(F.col("id").alias("department_id"), F.upper("name").alias("department_key"))
              .join(job_titles.distinct(), "department_key", "inner")
              .select("department_id", F.col("title")))
    has_titles = titles.select("department_id").distinct()
    checked = current.join(F.broadcast(has_titles), "department_id", "left_semi")
    matched = checked.join(F.broadcast(titles), (checked["department_id"] == titles["department_id"])
                           & (checked["employee_position"] == titles["title"]), "left_anti")
    return matched.select("id", "department_id", "employee_position")


def idle_staff(staff: DataFrame, window_activity: DataFrame) -> DataFrame:
    """Current employees with no activity among ``window_activity``."""
    active = window_activity.select(F.col("employees_id").alias("id")).distinct()
    return current_department(staff).join(active, "id", "left_anti").select("id", "department_id")


def upsert_current(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge newer staff records into a one-row-per-id current table.

    A source row replaces the target row when it is later by
    ``(created_at, department_id)``; on a tie the target row stays, and unseen
    ids are inserted.  Reruns change nothing.
    """
    others = [name for name in STAFF_COLUMNS if name not in ("id", "created_at", "department_id")]
    rows = target.select(*STAFF_COLUMNS, F.lit(1).alias("_stays")).unionByName(source.select(*STAFF_COLUMNS, F.lit(0).alias("_stays")))
    latest = rows.groupBy("id").agg(F.max(F.struct("created_at", "department_id", "_stays", *others)).alias("r"))
    return latest.select("id", *[F.col(f"r.{name}").alias(name) for name in (*others, "department_id", "created_at")])
