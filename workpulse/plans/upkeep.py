"""Upkeep of the lake's catalog tables in place: missed refreshes, repair and erasure."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.functions.time import hour_end, one_hour
from workpulse.operators.multiset import expand_copies, multiset_excess
from workpulse.session import checkpoint_root
from workpulse.sources.catalog import DayTable, Lake


def _stored(rows: DataFrame) -> DataFrame:
    """Rows kept as they are now, whatever is written to the tables they come from."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def _missed_hours(spark: SparkSession, lake: Lake) -> tuple | None:
    """The first and last whole hour without a refresh, or None."""
    curated, raw = lake.curated_activity, lake.activity_log
    last_day = curated.read(spark).agg(F.max(curated.day)).first()[0]
    if last_day is None:
        return None
    refreshed = F.lit(curated.read(spark).where(F.col(curated.day) == F.lit(last_day)).agg(F.max("start_date")).first()[0])
    landed = raw.read(spark).where(F.col("start_date") > refreshed - one_hour()).agg(F.max("start_date").alias("latest"))
    # The last hour is the latest before landed + 1 hour.
    hours = landed.select(hour_end(refreshed).alias("first"), hour_end(F.col("latest")).alias("last")).where("first <= last").first()
    return tuple(hours) if hours else None


def _refresh_hour(time: Column, first: Column) -> Column:
    """The first of the missed refreshes that selects a row of this time.

    A refresh selects both ends of the hour before it, so a row on a whole
    hour belongs to two; the second finds it in place already.
    """
    return F.when(hour_end(time) >= first, hour_end(time)).when(time + one_hour() == first, first)


def catch_up(spark: SparkSession, lake: Lake) -> DataFrame:
    """Append what all hourly refreshes since the latest curated activity would have appended.

    The refreshes are not run one by one.  Equal rows have equal times, so a
    row's copies all come with the same refresh, and one comparison with the
    curated tables serves all hours.  Returns run_at, table_name and
    rows_appended for every missed hour.  Activity goes last: it marks how far
    the lake is, so a run that failed before is made up for by the next.
    """
    schema = "run_at timestamp, table_name string, rows_appended bigint"
    missed = _missed_hours(spark, lake)
    if missed is None:
        return spark.createDataFrame([], schema)
    first, last = map(F.lit, missed)
    hours = spark.range(1).select(F.explode(F.sequence(first, last, one_hour())).alias("run_at"))
    reports = []
    for name, (raw, curated) in lake.sources().items():
        def selected(rows: DataFrame, time: str = curated.time) -> DataFrame:
            return rows.where(F.col(time).between(first - one_hour(), last))

        candidates = curated.conform(selected(raw.read(spark)))
        held = curated.read(spark).where(F.col(curated.day).between((first - one_hour()).cast("date"), last.cast("date")))
        missing = _stored(multiset_excess(candidates, selected(held)))
        curated.append(expand_copies(missing))
        appended = missing.groupBy(_refresh_hour(F.col(curated.time), first).alias("run_at")).agg(F.sum("copies").alias("appended"))
        reports.append(hours.join(appended, "run_at", "left").select(
            "run_at", F.lit(name).alias("table_name"), F.coalesce("appended", F.lit(0)).alias("rows_appended")))
    return reduce(DataFrame.unionByName, reports)


def _day_sums(table: DataFrame, day: str, name: str) -> DataFrame:
    """Rows of each day and two sums over their hashes: equal for equal days, whatever the order."""
    # A hash passes over nulls, so where they are counts as well.
    values = [*table.columns, *[F.isnull(column) for column in table.columns]]
    wide = [F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)") for seed in (1, 2)]
    return table.groupBy(day).agg(F.count("*").alias(f"{name}_rows"), F.array(*map(F.sum, wide)).alias(f"{name}_sums"))


def _reconcile_table(spark: SparkSession, name: str, raw: DayTable, curated: DayTable) -> DataFrame:
    day = curated.day
    wanted, held = curated.conform(raw.read(spark)), curated.read(spark)
    days = _stored(_day_sums(wanted, day, "wanted").join(_day_sums(held, day, "held"), day, "full"))
    # As many as there are days, of which a century has 36,525.
    differing = [row[0] for row in days.where(~F.col("wanted_sums").eqNullSafe(F.col("held_sums"))).select(day).collect()]

    columns = [*curated.columns, day]
    both = wanted.select(*columns, F.lit(1).alias("wanted"), F.lit(0).alias("held")) \
        .unionByName(held.select(*columns, F.lit(0).alias("wanted"), F.lit(1).alias("held"))).where(F.col(day).isin(differing))
    changes = _stored(both.groupBy(*columns).agg((F.sum("wanted") - F.sum("held")).alias("copies")).where("copies <> 0"))
    counts = _stored(changes.groupBy(day).agg(F.sum(F.greatest("copies", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed")))

    # Days that only lack rows get them in new files; the others are written anew from the raw table.
    surplus = counts.where("removed > 0").join(days, day).select(day, "wanted_rows").collect()
    anew = [row[day] for row in surplus]
    missing = changes.where((F.col("copies") > 0) & ~F.col(day).isin(anew))
    if not missing.isEmpty():
        curated.append(expand_copies(missing))
    if anew:
        curated.replace_days(wanted.where(F.col(day).isin(anew)), [row[day] for row in surplus if not row["wanted_rows"]])
    before, added, removed = (F.coalesce(F.col(column), F.lit(0)) for column in ("held_rows", "added", "removed"))
    return days.join(counts, day, "left").select(
        F.lit(name).alias("table_name"), F.col(day).alias("day"), before.alias("rows_before"), added.alias("rows_added"),
        removed.alias("rows_removed"), (before + added - removed).alias("rows_after"))


def reconcile(spark: SparkSession, lake: Lake) -> DataFrame:
    """Make both curated tables hold every row exactly as often as the raw tables do.

    Sums over row hashes show which days differ; only their rows are compared,
    and only their files change.  Returns rows_before, rows_added, rows_removed
    and rows_after for each table and day.
    """
    return reduce(DataFrame.unionByName, [_reconcile_table(spark, name, *pair) for name, pair in lake.sources().items()])


def erase_employees(spark: SparkSession, lake: Lake, ids: Collection[int]) -> DataFrame:
    """Remove every row about the given employees from all four tables.

    Days with such rows are written anew without them, which deletes their old
    files.  Search indexes and topics keep their own copies.  Returns
    rows_before, rows_erased and rows_after for each table.
    """
    found = []
    for name, table in lake.tables().items():
        concerned = F.coalesce(F.col(table.employee).isin(*ids), F.lit(False))
        days = table.read(spark).groupBy(table.day).agg(F.count("*").alias("held"), F.count_if(concerned).alias("erased")).collect()
        touched = [row for row in days if row["erased"]]
        if touched:
            left = table.read(spark).where(F.col(table.day).isin([row[table.day] for row in touched]) & ~concerned)
            table.replace_days(left, [row[table.day] for row in touched if row["erased"] == row["held"]])
        held, erased = (sum(row[column] for row in days) for column in ("held", "erased"))
        found.append((name, held, erased, held - erased))
    return spark.createDataFrame(found, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
