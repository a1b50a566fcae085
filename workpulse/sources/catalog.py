"""The lake's tables in the session catalog, stored by day and changed in place.

Every table is partitioned by the UTC day of one of its times.  Changes touch
whole days only: the files of all other days stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.functions.time import utc_day
from workpulse.schemas import ACTIVITY_LOG, EVENT_COLUMNS, STAFF_COLUMNS

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Put ``rows``, in the table's column order, in place of all rows of the partitions they hold.

    ``rows`` may read the table: new files are staged first and then put in
    place partition by partition, so that a failed run leaves each old or new.
    """
    spark = rows.sparkSession
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
    spark.catalog.refreshTable(table)


@dataclass(frozen=True)
class DayTable:
    """Catalog table ``name``: ``columns`` and, last, the UTC day of ``time``."""

    name: str
    columns: tuple[str, ...]
    time: str
    employee: str

    @property
    def day(self) -> str:
        return f"{self.time}_day"

    def conform(self, rows: DataFrame) -> DataFrame:
        """``rows`` under the table's columns, in its order."""
        return rows.select(*self.columns, utc_day(F.col(self.time)).alias(self.day))

    def create(self, rows: DataFrame, location: str | None = None) -> None:
        """Make the table from ``rows``, which need no day column; it must not exist yet."""
        writer = self._few_files(self.conform(rows)).write.format("parquet").partitionBy(self.day)
        (writer.option("path", location) if location else writer).saveAsTable(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows under the table's columns, in its order."""
        return spark.table(self.name).select(*self.columns, self.day)

    def append(self, rows: DataFrame) -> None:
        """Add rows; existing files stay."""
        self._few_files(rows.select(*self.columns, self.day)).write.insertInto(self.name)

    def replace_days(self, rows: DataFrame, emptied: Iterable = ()) -> None:
        """Put ``rows`` in place of all rows of the days they hold, and remove all rows of ``emptied`` days."""
        overwrite_partitions(self._few_files(rows.select(*self.columns, self.day)), self.name)
        spark = rows.sparkSession
        types = {field.name: field.dataType.simpleString() for field in rows.schema}
        nothing = ", ".join(f"CAST(NULL AS {types[column]})" for column in self.columns)
        for day in emptied:
            spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({self.day} = DATE'{day}') SELECT {nothing} WHERE false")
        spark.catalog.refreshTable(self.name)

    def _few_files(self, rows: DataFrame) -> DataFrame:
        # A task holds whole days as far as they are small; large days are split.
        return rows.hint("rebalance", self.day)


@dataclass(frozen=True)
class Lake:
    """The raw tables and the curated tables made from them, by their catalog names."""

    staff: DayTable
    activity_log: DayTable
    curated_staff: DayTable
    curated_activity: DayTable

    @classmethod
    def named(cls, staff: str = "staff", activity_log: str = "activity_log", curated_staff: str = "curated_staff",
              curated_activity: str = "curated_activity") -> "Lake":
        return cls(DayTable(staff, tuple(STAFF_COLUMNS), "created_at", "id"),
                   DayTable(activity_log, tuple(ACTIVITY_LOG.fieldNames()), "landed_at", "employees_id"),
                   DayTable(curated_staff, tuple(STAFF_COLUMNS), "created_at", "id"),
                   DayTable(curated_activity, tuple(EVENT_COLUMNS), "start_date", "employees_id"))

    def sources(self) -> dict[str, tuple[DayTable, DayTable]]:
        """Raw and curated table for each kind of curated row."""
        return {"curated_staff": (self.staff, self.curated_staff), "curated_activity": (self.activity_log, self.curated_activity)}

    def tables(self) -> dict[str, DayTable]:
        return {"staff": self.staff, "activity_log": self.activity_log} | {name: pair[1] for name, pair in self.sources().items()}
