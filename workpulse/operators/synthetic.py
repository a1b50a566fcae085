"""Seeded synthetic staff and activity at cluster scale.

Every random draw is ``pmod(xxhash64(row id, seed, purpose), k)``: a pure
function of the row, so the output does not depend on partitioning, task
order or retries, and the same seed and size always give the same rows.
Vocabularies (departments, titles, action/location pairs) are fixed-size
dimensions and are broadcast; the staff table is not, and is joined by a
dense row index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.time import as_timestamp

INDEX_BUCKETS = 256
# Rows per bucket aimed for by ``dense_index`` when the row count is known.
ROWS_PER_INDEX_BUCKET = 1_000_000


def draw(row_id: Column, seed: int, purpose: str, k) -> Column:
    """A uniform integer in ``[0, k)`` for the row, seed and purpose."""
    return F.pmod(F.xxhash64(row_id, F.lit(int(seed)), F.lit(purpose)), k if isinstance(k, Column) else F.lit(k))


def _letters(row_id: Column, seed: int, purpose: str, length: int) -> Column:
    digest = F.sha2(F.concat_ws(":", row_id.cast("string"), F.lit(str(seed)), F.lit(purpose)), 256)
    return F.initcap(F.translate(F.substring(digest, 1, length), "0123456789", "ghijklmnop"))


def eligible_departments(departments: DataFrame, job_titles: DataFrame, names=None) -> DataFrame:
    """``(dept_index, department_id, titles)`` of the departments to draw from.

    By default every department whose upper-cased name has titles; a named
    department without titles is an error.
    """
    titles = (job_titles.groupBy("department_key")
              .agg(F.sort_array(F.collect_set("title")).alias("titles")))
    depts = departments.select(F.col("id").alias("department_id"), F.upper("name").alias("department_key"), "name")
    if names is not None:
        known = {r["name"] for r in depts.where(F.col("name").isin(*names)).select("name").distinct().collect()}
        if unknown := sorted(set(names) - known):
            raise ValueError("unknown departments: " + ", ".join(unknown))
        depts = depts.where(F.col("name").isin(*names))
        missing = depts.join(titles, "department_key", "left_anti")
        if not missing.isEmpty():
            raise ValueError("departments without job titles cannot be drawn: " + ", ".join(
                r["name"] for r in missing.select("name").limit(20).collect()))
    chosen = depts.join(titles, "department_key", "inner")
    w = Window.orderBy("department_id")  # a fixed-size dimension: a handful of rows
    return chosen.select(F.row_number().over(w).alias("dept_index"), "department_id", "titles")


def generate_staff(departments: DataFrame, job_titles: DataFrame, n: int, seed: int, as_of,
                   names=None) -> DataFrame:
    """``n`` staff records with ids 0..n-1, uniform department, uniform title within it."""
    spark = departments.sparkSession
    pool = eligible_departments(departments, job_titles, names).cache()
    k = pool.count()
    if k == 0:
        raise ValueError("no department with job titles to draw from")
    ids = spark.range(int(n)).withColumnRenamed("id", "row_id")
    picked = ids.withColumn("dept_index", draw(F.col("row_id"), seed, "department", k) + 1)
    joined = picked.join(F.broadcast(pool), "dept_index")
    title = F.element_at("titles", (draw(F.col("row_id"), seed, "title", F.size("titles")) + 1).cast("int"))
    first = _letters(F.col("row_id"), seed, "first", 6)
    last = _letters(F.col("row_id"), seed, "last", 8)
    phone = F.format_string("+1-555-%07d", draw(F.col("row_id"), seed, "phone", 10_000_000))
    return joined.select(
        F.col("row_id").alias("id"),
        F.concat_ws(" ", first, last).alias("full_name"),
        title.alias("employee_position"),
        phone.alias("contact_info"),
        F.col("department_id").cast("bigint").alias("department_id"),
        as_timestamp(as_of).alias("created_at"),
    )


def dense_index(df: DataFrame, order_cols: list[str], buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Add ``row_index`` = 0..count-1 without a single-partition window.

    Rows are spread over hash buckets of their content, ranked within their
    bucket, and offset by the sizes of the earlier buckets (a window over one
    row per bucket).  Identical rows share a bucket and get consecutive
    indexes.
    """
    bucket = F.pmod(F.xxhash64(*order_cols), F.lit(buckets))
    keyed = df.withColumn("_bucket", bucket)
    ranked = keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_bucket", F.coalesce(
        F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn("row_index", F.col("_offset") + F.col("_rank") - 1)
            .drop("_bucket", "_rank", "_offset"))


def action_slots(catalog: DataFrame) -> DataFrame:
    """``(slot, location, action)``: one row per action and each of its locations."""
    pairs = catalog.select("action", F.explode("locations").alias("location"))
    w = Window.orderBy("action", "location")  # a fixed vocabulary of a few dozen pairs
    return pairs.select((F.row_number().over(w) - 1).alias("slot"), "location", "action")


def generate_activity(staff: DataFrame, catalog: DataFrame, n: int, seed: int, as_of) -> DataFrame:
    """``n`` events with distinct ids for employees drawn uniformly over staff rows.

    Half start at ``as_of``, half 1 to 10 whole days earlier; each lasts 1 to
    60 whole minutes; (location, action) is uniform over the catalog's pairs.
    """
    spark = staff.sparkSession
    m = staff.count()
    buckets = max(INDEX_BUCKETS, m // ROWS_PER_INDEX_BUCKET + 1)
    people = dense_index(staff.select("id", "created_at", "department_id", "full_name"),
                         ["id", "created_at", "department_id", "full_name"], buckets).select(
        F.col("row_index"), F.col("id").alias("employees_id"))
    slots = action_slots(catalog).cache()
    s = slots.count()
    if m == 0 or s == 0:
        raise ValueError("need at least one staff row and one catalog action")
    rid = F.col("row_id")
    events = spark.range(int(n)).withColumnRenamed("id", "row_id").select(
        "row_id",
        draw(rid, seed, "employee", m).alias("row_index"),
        draw(rid, seed, "slot", s).alias("slot"),
        draw(rid, seed, "backdate", 2).alias("_back"),
        (draw(rid, seed, "days", 10) + 1).alias("_days"),
        (draw(rid, seed, "minutes", 60) + 1).alias("_minutes"),
    )
    start = F.when(F.col("_back") == 0, as_timestamp(as_of)).otherwise(
        as_timestamp(as_of) - F.make_dt_interval(days=F.col("_days").cast("int")))
    return (events.join(people, "row_index").join(F.broadcast(slots), "slot")
            .select(F.col("row_id").alias("id"), "employees_id", "action", "location",
                    start.alias("start_date"),
                    (start + F.make_dt_interval(mins=F.col("_minutes").cast("int"))).alias("end_date")))
