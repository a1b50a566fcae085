"""Lake refresh: replay safety, backfill completeness and the blind append."""

from __future__ import annotations

from pyspark.sql import functions as F

from workpulse.plans import refresh
from workpulse.plans.layout import layout_stats, rewrite_layout
from workpulse.schemas import CURATED_ACTIVITY_COLUMNS
from workpulse.session import scratch_path
from workpulse.sources.tables import read_table

AS_OF = "2024-03-29 01:00:00"


def staged_copy(spark, root):
    path = scratch_path(spark, "test_curated_activity")
    refresh.append_activity(read_table(spark, root, "curated_activity"), path)
    return path


def test_refresh_twice_appends_nothing_the_second_time(spark, small):
    activity = read_table(spark, small, "activity_log")
    path = staged_copy(spark, small)
    first = refresh.refresh_activity(activity, path, AS_OF, hours=24).count()
    second = refresh.refresh_activity(activity, path, AS_OF, hours=24).count()
    assert first > 0 and second == 0


def test_backfill_leaves_target_with_every_raw_copy(spark, small):
    activity = read_table(spark, small, "activity_log")
    path = staged_copy(spark, small)
    refresh.backfill_activity(activity, path, "2024-03-01", "2024-03-31")
    assert refresh.backfill_activity(activity, path, "2024-03-01", "2024-03-31").count() == 0
    raw = refresh.conform_activity(activity).where(F.col("start_date_day").between("2024-03-01", "2024-03-31"))
    target = refresh.read_curated_activity(spark, path)
    assert raw.exceptAll(target.select(*CURATED_ACTIVITY_COLUMNS)).count() == 0


def test_blind_append_doubles_on_rerun(spark, small):
    activity = read_table(spark, small, "activity_log")
    path = staged_copy(spark, small)
    before = refresh.read_curated_activity(spark, path).count()
    n1 = refresh.blind_append_activity(activity, path, AS_OF, 1).count()
    n2 = refresh.blind_append_activity(activity, path, AS_OF, 1).count()
    assert n1 == n2 and refresh.read_curated_activity(spark, path).count() == before + n1 + n2


def test_bootstrap_leaves_an_existing_table_alone(spark, small):
    activity = read_table(spark, small, "activity_log")
    name = "test_bootstrap_activity"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = scratch_path(spark, "test_bootstrap")
    first = refresh.bootstrap_curated_activity(activity, name, AS_OF, 24, location).count()
    again = refresh.bootstrap_curated_activity(activity, name, "2024-03-20 00:00:00", 240, location).count()
    assert first == again
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_layout_rewrite_keeps_rows_and_reports_partitions(spark, small):
    curated = read_table(spark, small, "curated_activity")
    dest = scratch_path(spark, "test_layout")
    rewrite_layout(curated, dest, codec="zstd", max_records_per_file=50)
    back = refresh.read_curated_activity(spark, dest).select(*CURATED_ACTIVITY_COLUMNS)
    assert back.exceptAll(curated).count() == 0 and curated.exceptAll(back).count() == 0
    stats = layout_stats(spark, dest)
    per_day = {r[0]: r[1] for r in curated.groupBy("start_date_day").count().collect()}
    got = {r["start_date_day"]: r for r in stats.collect()}
    assert {d: r["rows"] for d, r in got.items()} == per_day
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in got.values())
    files = spark.read.parquet(dest).select(F.input_file_name().alias("f")).distinct().collect()
    assert all(".zstd." in r["f"] for r in files)


def test_upsert_changes_only_buckets_of_newer_records(spark, small):
    from workpulse.operators.staff import current_staff
    from workpulse.operators.windows import trailing_window

    def files():
        rows = spark.table(name).select("id_bucket", F.col("_metadata.file_path")).distinct().collect()
        return {bucket: {row[1] for row in rows if row[0] == bucket} for bucket in {row[0] for row in rows}}

    staff, name = read_table(spark, small, "staff"), "test_current_staff"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    refresh.create_current_staff_table(trailing_window(staff, "2024-03-20 00:00:00", 24 * 400, time_col="created_at"), name, scratch_path(spark, name), 8)
    before = files()
    ids = [row["id"] for row in spark.table(name).where("id_bucket IN (1, 2)").collect()]
    source = staff.where(F.col("id").isin(ids)).unionByName(staff.where(F.col("id").isin(ids)).withColumn("created_at", F.lit("2020-01-01").cast("timestamp")))
    newest = staff.where(F.col("id") == ids[0]).limit(1).withColumn("created_at", F.lit("2025-01-01").cast("timestamp"))
    once = sorted(refresh.upsert_current_staff_table(source.unionByName(newest), name).collect())
    after = files()
    assert all(after[bucket] == held for bucket, held in before.items() if bucket not in (1, 2)) and after != before
    assert sorted(refresh.upsert_current_staff_table(source.unionByName(newest), name).collect()) == once and files() == after
    everything = refresh.upsert_current_staff_table(staff, name)
    expected = current_staff(staff.unionByName(newest)).select("id", "created_at", "department_id")
    assert sorted(everything.select("id", "created_at", "department_id").collect()) == sorted(expected.collect())
    spark.sql(f"DROP TABLE {name}")


def test_refresh_over_read_only_earlier_rows(spark, small):
    from workpulse.sources.tables import table_path

    activity = read_table(spark, small, "activity_log")
    target = scratch_path(spark, "test_overlay")
    earlier = [table_path(small, "curated_activity")]
    first = refresh.refresh_activity(activity, target, AS_OF, 24, earlier).count()
    assert refresh.refresh_activity(activity, target, AS_OF, 24, earlier).count() == 0
    staged = staged_copy(spark, small)
    assert refresh.refresh_activity(activity, staged, AS_OF, 24).count() == first


def test_day_scan_of_empty_ranges_gives_no_rows(spark, small):
    from workpulse.sources.lake import scan_days

    path = staged_copy(spark, small)
    assert scan_days(spark, path, "2024-03-22", "2024-03-20").count() == 0   # empty range
    assert scan_days(spark, path, "2023-01-01", "2023-01-02").count() == 0   # days without data
    assert scan_days(spark, path, "2024-03-20", "2024-03-20").count() > 0


def test_missing_target_locations_read_as_empty(spark, small):
    from workpulse.schemas import CURATED_ACTIVITY

    missing = scratch_path(spark, "test_missing")
    assert refresh.read_existing(spark, [missing], CURATED_ACTIVITY).count() == 0
    path = staged_copy(spark, small)
    both = refresh.read_existing(spark, [missing, path], CURATED_ACTIVITY).count()
    assert both == read_table(spark, small, "curated_activity").count()


def test_clustered_layout_skips_files_by_employee_and_by_time(spark, medium):
    curated = read_table(spark, medium, "curated_activity").where("start_date > '2000-01-01'")
    dest = scratch_path(spark, "test_clustered")
    rewrite_layout(curated, dest, partition_by=(), cluster_by=("employees_id", "start_date"), rows_per_file=300)
    back = refresh.read_curated_activity(spark, dest)
    assert back.exceptAll(curated).count() == 0 and back.count() == curated.count()
    ranges = back.groupBy(F.col("_metadata.file_path")).agg(*[f(c).alias(f"{name}_{c}") for c in ("employees_id", "start_date")
                                                               for name, f in (("low", F.min), ("high", F.max))]).collect()
    some = curated.where("employees_id <> 17").orderBy(F.xxhash64("id", "start_date")).limit(20).collect()
    for column in ("employees_id", "start_date"):
        read = sum(row[f"low_{column}"] <= one[column] <= row[f"high_{column}"] for row in ranges for one in some) / len(some)
        assert read < 0.35 * len(ranges), (column, read, len(ranges))
