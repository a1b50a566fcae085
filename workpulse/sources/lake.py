"""Day-pruned reads of the curated activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.schemas import CURATED_ACTIVITY


def scan_days(spark: SparkSession, path: str, first_day, last_day) -> DataFrame:
    """Curated activity rows whose ``start_date_day`` lies in ``[first_day, last_day]``.

    On a table foldered by ``start_date_day`` the predicate prunes folders, so
    only those days are listed and read; on a single-file table it is pushed
    into the Parquet reader and skips row groups.  Days without data give no
    rows and no error.
    """
    day = F.col("start_date_day")
    lo = F.lit(str(first_day)).cast("date")
    hi = F.lit(str(last_day)).cast("date")
    return spark.read.schema(CURATED_ACTIVITY).parquet(path).where((day >= lo) & (day <= hi))
