"""Incremental promotion of raw rows into the curated tables.

The raw tables have no event key (ids repeat and exact duplicates are real),
and plain Parquet has no MERGE.  Each refresh therefore appends, per distinct
candidate row, only the copies the target does not hold yet
(``multiset_excess``).  A rerun appends nothing and a wider range is a safe
backfill.  The target is read only for the days or times the candidates
cover, so partition pruning and pushed filters bound the read.

The rows to append are checkpointed to the session's checkpoint folder before
they are written: the returned DataFrame then reads that stable copy instead
of re-evaluating against a target that now holds them, and a lost executor
during the append recomputes from the copy, not from the raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.functions.time import as_timestamp, hours_before, utc_day
from workpulse.operators.multiset import expand_copies, multiset_excess
from workpulse.operators.staff import current_staff, upsert_current
from workpulse.operators.windows import days_window, trailing_window
from workpulse.schemas import CURATED_ACTIVITY, CURATED_ACTIVITY_COLUMNS, EVENT_COLUMNS, STAFF, STAFF_COLUMNS
from workpulse.session import checkpoint_root
from workpulse.sources.catalog import overwrite_partitions

PARTITION_COLUMN = "start_date_day"


def conform_activity(activity: DataFrame) -> DataFrame:
    """Raw activity projected onto the curated columns, in table order."""
    return activity.select(*EVENT_COLUMNS, utc_day(F.col("start_date")).alias(PARTITION_COLUMN))


def conform_staff(staff: DataFrame) -> DataFrame:
    """Raw staff projected onto the curated staff columns, in table order."""
    return staff.select(*STAFF_COLUMNS)


def read_curated_activity(spark: SparkSession, path: str) -> DataFrame:
    """The curated activity table stored at ``path`` (partitioned by day or not)."""
    return spark.read.schema(CURATED_ACTIVITY).parquet(path)


def read_curated_staff(spark: SparkSession, path: str) -> DataFrame:
    """The curated staff table stored at ``path``."""
    return spark.read.schema(STAFF).parquet(path)


def read_existing(spark: SparkSession, paths, schema) -> DataFrame:
    """Union of the tables stored at ``paths``; paths that do not exist yet add no rows.

    A curated table can be split over read-only earlier locations and the
    location new rows are appended to.
    """
    parts = []
    for path in paths:
        try:
            parts.append(spark.read.schema(schema).parquet(path))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    if not parts:
        return spark.createDataFrame([], schema)
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def append_activity(rows: DataFrame, path: str) -> None:
    """Append curated activity rows to ``path``, foldered by event day."""
    (rows.select(*CURATED_ACTIVITY_COLUMNS).write.mode("append")
     .partitionBy(PARTITION_COLUMN).parquet(path))


def append_staff(rows: DataFrame, path: str) -> None:
    """Append curated staff rows to ``path``."""
    rows.select(*STAFF_COLUMNS).write.mode("append").parquet(path)


def _promote_activity(candidates: DataFrame, target: DataFrame, path: str) -> DataFrame:
    excess = multiset_excess(candidates.select(*CURATED_ACTIVITY_COLUMNS), target, count_col="_copies")
    appended = _materialize(expand_copies(excess, "_copies"))
    append_activity(appended, path)
    return appended


def refresh_activity(activity: DataFrame, target_path: str, as_of, hours: int = 1,
                     earlier_paths=()) -> DataFrame:
    """Promote raw activity started in ``[as_of - hours, as_of]``; returns the appended rows.

    The target is the table at ``target_path`` together with any read-only
    ``earlier_paths`` holding older rows of the same table; new rows are
    appended at ``target_path``.
    """
    spark = activity.sparkSession
    candidates = conform_activity(trailing_window(activity, as_of, hours, inclusive=True))
    first_day = utc_day(hours_before(as_of, hours))
    last_day = utc_day(as_timestamp(as_of))
    target = read_existing(spark, [target_path, *earlier_paths], CURATED_ACTIVITY).where(
        F.col(PARTITION_COLUMN).between(first_day, last_day))
    return _promote_activity(candidates, target, target_path)


def backfill_activity(activity: DataFrame, target_path: str, first_day, last_day, earlier_paths=()) -> DataFrame:
    """Promote raw activity of the event days ``[first_day, last_day]`` the target lacks."""
    spark = activity.sparkSession
    candidates = conform_activity(days_window(activity, first_day, last_day))
    target = read_existing(spark, [target_path, *earlier_paths], CURATED_ACTIVITY).where(
        F.col(PARTITION_COLUMN).between(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")))
    return _promote_activity(candidates, target, target_path)


def refresh_staff(staff: DataFrame, target_path: str, as_of, hours: int = 1, earlier_paths=()) -> DataFrame:
    """Promote raw staff records created in ``[as_of - hours, as_of]``; returns the appended rows."""
    spark = staff.sparkSession
    candidates = conform_staff(trailing_window(staff, as_of, hours, time_col="created_at", inclusive=True))
    target = trailing_window(read_existing(spark, [target_path, *earlier_paths], STAFF), as_of, hours,
                             time_col="created_at", inclusive=True)
    excess = multiset_excess(candidates, target, count_col="_copies")
    appended = _materialize(expand_copies(excess, "_copies"))
    append_staff(appended, target_path)
    return appended


def blind_append_activity(activity: DataFrame, target_path: str, as_of, hours: int = 1) -> DataFrame:
    """The original hourly append: every row started since ``as_of - hours``, unchecked.

    No upper bound and no comparison with the target, so reruns duplicate
    rows.  Kept to reproduce the original lake's contents.
    """
    rows = conform_activity(activity.where(F.col("start_date") >= hours_before(as_of, hours)))
    appended = _materialize(rows)
    append_activity(appended, target_path)
    return appended


@dataclass(frozen=True)
class LakePaths:
    """Locations of the curated tables (where new rows are appended), and
    read-only locations holding their earlier rows, if any."""

    curated_staff: str
    curated_activity: str
    earlier_staff: tuple = ()
    earlier_activity: tuple = ()


def refresh_lake(staff: DataFrame, activity: DataFrame, paths: LakePaths, as_of, hours: int = 1) -> DataFrame:
    """Refresh curated staff, then curated activity, with one clock.

    Returns ``(table_name, rows_appended)``.  The two appends are separate
    commits; because each is replay-safe, rerunning after a failure between
    them completes the refresh without duplicates.
    """
    spark = staff.sparkSession
    staff_rows = refresh_staff(staff, paths.curated_staff, as_of, hours, paths.earlier_staff).count()
    activity_rows = refresh_activity(activity, paths.curated_activity, as_of, hours,
                                     paths.earlier_activity).count()
    return spark.createDataFrame(
        [("curated_staff", staff_rows), ("curated_activity", activity_rows)],
        "table_name string, rows_appended bigint",
    )


def bootstrap_table(df: DataFrame, table: str, location: str | None = None,
                    partition_by: tuple[str, ...] = (), provider: str = "parquet") -> DataFrame:
    """Create catalog table ``table`` from ``df`` only if it does not exist yet.

    Uses ``CREATE TABLE IF NOT EXISTS ... AS SELECT``; an existing table is
    left unchanged.  Returns the table's rows.
    """
    spark = df.sparkSession
    view = f"_bootstrap_source_{abs(hash(table))}"
    df.createOrReplaceTempView(view)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {provider}{parts}{where} AS SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(table)


def bootstrap_curated_activity(activity: DataFrame, table: str, as_of, hours: int = 1,
                               location: str | None = None) -> DataFrame:
    """Create the curated activity table from the first refresh window if absent."""
    first = conform_activity(trailing_window(activity, as_of, hours, inclusive=True))
    return bootstrap_table(first, table, location, (PARTITION_COLUMN,)).select(*CURATED_ACTIVITY_COLUMNS)


def bootstrap_curated_staff(staff: DataFrame, table: str, as_of, hours: int = 1,
                            location: str | None = None) -> DataFrame:
    """Create the curated staff table from the first refresh window if absent."""
    first = conform_staff(trailing_window(staff, as_of, hours, time_col="created_at", inclusive=True))
    return bootstrap_table(first, table, location).select(*STAFF_COLUMNS)


BUCKET = "id_bucket"
BUCKETS_PROPERTY = "id_buckets"


def create_current_staff_table(staff: DataFrame, table: str, location: str | None = None, buckets: int = 256) -> None:
    """Make catalog table ``table`` of current staff records, dealt into ``buckets`` folders by id."""
    rows = current_staff(staff).withColumn(BUCKET, _bucket_of(buckets)).hint("rebalance", BUCKET)
    writer = rows.select(*STAFF_COLUMNS, BUCKET).write.format("parquet").partitionBy(BUCKET)
    (writer.option("path", location) if location else writer).saveAsTable(table)
    staff.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{int(buckets)}')")


def _bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(int(buckets))).cast("int")


def upsert_current_staff_table(source: DataFrame, table: str) -> DataFrame:
    """Merge staff records into the one-row-per-id catalog table ``table``.

    A source row replaces the table's row of its id when it is later by
    ``(created_at, department_id)``; new ids are inserted.  Only buckets that
    an id changes in are written anew, so an hour's records touch few files
    and merging the same records again touches none.  Returns the table after
    the merge.
    """
    spark = source.sparkSession
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{BUCKETS_PROPERTY}')").first()["value"])
    version = F.struct("created_at", "department_id")
    held = spark.table(table)
    newer = current_staff(source).withColumn(BUCKET, _bucket_of(buckets)).select(*STAFF_COLUMNS, BUCKET, version.alias("_new"))
    changed = newer.join(held.select(BUCKET, "id", version.alias("_old")), [BUCKET, "id"], "left") \
        .where(F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
    touched = [row[0] for row in changed.select(BUCKET).distinct().collect()]
    if touched:
        of_buckets = F.col(BUCKET).isin(touched)
        merged = upsert_current(held.where(of_buckets), newer.where(of_buckets)).withColumn(BUCKET, _bucket_of(buckets))
        overwrite_partitions(merged.select(*STAFF_COLUMNS, BUCKET).hint("rebalance", BUCKET), table)
    return spark.table(table).select(*STAFF_COLUMNS)
