"""What held just before an event: the room an employee came from, the staff record in force.

Both look back along one employee's time line, so they are running maxima
over time chunks (``chunked_scan``): a busy employee is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.operators.scan import DEFAULT_TARGET_ROWS, add_time_chunks, chunked_scan

CHUNK_SECONDS = 7 * 24 * 3600


def room_flow(activity: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Moves between rooms per UTC day: how many, and by how many employees.

    A move is an event whose location differs from that of the employee's event
    before it, by start time and then location.  Events without a location are
    passed over and repeated ones count once.
    """
    seen = activity.where("location IS NOT NULL").select("employees_id", "start_date", "location").distinct()
    chunked = add_time_chunks(seen, ["employees_id"], F.col("start_date"), CHUNK_SECONDS, target_rows)
    place = F.struct("start_date", "location")
    before = chunked_scan(chunked, ["employees_id"], "_chunk", [F.col("start_date"), F.col("location")], place, "max",
                          "before", include_current=False)
    return (before.where("before.location != location")
            .groupBy(F.to_date("start_date").alias("day"), F.col("before.location").alias("from_location"),
                     F.col("location").alias("to_location"), "employees_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("day", "from_location", "to_location")
            .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("employees")))


def with_record_in_force(activity: DataFrame, staff: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``in_force_since`` and ``department_id`` of the employee's latest staff record at the start of each event.

    Of records created at one time the larger ``department_id`` counts.  Both
    columns are null when the employee had no record yet.  Staff records join
    the events' time line, so the work does not grow with records per employee.
    """
    # Events without an employee or a time have no place on a time line.
    placed = F.col("employees_id").isNotNull() & F.col("start_date").isNotNull()
    others, activity = activity.where(~placed), activity.where(placed)
    record = F.struct(F.col("created_at"), F.col("department_id"))
    records = staff.select(F.col("id").alias("employees_id"), F.col("created_at").alias("_at"), F.lit(0).alias("_kind"), record.alias("_record"))
    event = F.struct(*activity.columns)
    line = activity.select("employees_id", F.col("start_date").alias("_at"), F.lit(1).alias("_kind"), event.alias("_event")) \
        .unionByName(records, allowMissingColumns=True)
    chunked = add_time_chunks(line, ["employees_id"], F.col("_at"), CHUNK_SECONDS, target_rows)
    found = chunked_scan(chunked, ["employees_id"], "_chunk", [F.col("_at"), F.col("_kind")], F.col("_record"), "max", "_latest")
    return found.where("_kind = 1").select("_event.*", F.col("_latest.created_at").alias("in_force_since"),
                                           F.col("_latest.department_id").alias("department_id")) \
        .unionByName(others, allowMissingColumns=True)
