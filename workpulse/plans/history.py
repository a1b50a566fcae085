"""The activity table as it was at the time: each event with the staff record then in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.functions.time import repair_millis_as_micros
from workpulse.operators.movement import with_record_in_force
from workpulse.operators.staff import department_names
from workpulse.plans.refresh import PARTITION_COLUMN, conform_activity
from workpulse.schemas import CURATED_ACTIVITY

ACTIVITY_HISTORY = T.StructType([
    *CURATED_ACTIVITY, T.StructField("in_force_since", T.TimestampType()),
    T.StructField("department_id", T.LongType()), T.StructField("department_name", T.StringType())])


def write_activity_history(activity: DataFrame, staff: DataFrame, departments: DataFrame, path: str) -> None:
    """Write every event with its department at the time to ``path``, foldered by event day.

    Times stored as epoch milliseconds are repaired in both tables first.
    Staff records created after an event never change its row.
    """
    repaired = conform_activity(activity.withColumns({name: repair_millis_as_micros(F.col(name)) for name in ("start_date", "end_date")}))
    records = staff.select("id", "department_id", repair_millis_as_micros(F.col("created_at")).alias("created_at"))
    names = department_names(departments).withColumnRenamed("id", "department_id")
    with_record_in_force(repaired, records).join(F.broadcast(names), "department_id", "left") \
        .select(*ACTIVITY_HISTORY.names).write.partitionBy(PARTITION_COLUMN).parquet(path)
