"""Generators: sizes, keys, ranges, shares and reproducibility."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from workpulse.operators.synthetic import dense_index, generate_activity, generate_staff
from workpulse.sources.tables import read_table

AS_OF = "2024-03-29 01:00:00"


def test_staff_generator(spark, small):
    departments = read_table(spark, small, "departments")
    titles = read_table(spark, small, "job_titles")
    n = 100_000
    staff = generate_staff(departments, titles, n, 7, AS_OF).cache()
    assert staff.count() == n
    assert staff.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (0, n - 1, n)
    shares = [r[1] / n for r in staff.groupBy("department_id").count().collect()]
    assert len(shares) == 5 and all(abs(s - 0.2) <= 0.01 for s in shares)
    keyed = departments.select(F.col("id").alias("department_id"), F.upper("name").alias("department_key"))
    allowed = keyed.join(titles, "department_key").select("department_id", F.col("title").alias("employee_position"))
    mismatched = staff.join(allowed, ["department_id", "employee_position"], "left_anti")
    assert mismatched.count() == 0
    again = generate_staff(departments, titles, n, 7, AS_OF)
    assert staff.exceptAll(again).count() == 0
    staff.unpersist()


def test_naming_a_department_without_titles_is_an_error(spark, small):
    with pytest.raises(ValueError):
        generate_staff(read_table(spark, small, "departments"), read_table(spark, small, "job_titles"),
                       10, 1, AS_OF, names=["Legal"])


def test_activity_generator(spark, small):
    staff = read_table(spark, small, "staff")
    catalog = read_table(spark, small, "action_catalog")
    n = 100_000
    events = generate_activity(staff, catalog, n, 11, AS_OF).cache()
    assert events.count() == n and events.select("id").distinct().count() == n
    pairs = [r[2] / n for r in events.groupBy("location", "action").count().collect()]
    assert len(pairs) == 20 and all(abs(p - 0.05) <= 0.005 for p in pairs)
    back = events.where(F.col("start_date") < F.to_timestamp(F.lit(AS_OF))).count() / n
    assert abs(back - 0.5) <= 0.01
    minutes = events.select(((F.unix_seconds("end_date") - F.unix_seconds("start_date")) / 60).alias("m"))
    assert minutes.agg(F.min("m"), F.max("m")).first() == (1.0, 60.0)
    assert events.join(staff.select(F.col("id").alias("employees_id")).distinct(), "employees_id",
                       "left_anti").count() == 0
    events.unpersist()


def test_dense_index_is_a_permutation(spark, odd):
    staff = read_table(spark, odd, "staff")
    idx = dense_index(staff, ["id", "created_at", "department_id", "full_name"])
    n = staff.count()
    assert idx.agg(F.min("row_index"), F.max("row_index"), F.count_distinct("row_index")).first() == (0, n - 1, n)


def test_unknown_department_is_an_error(spark, small):
    import pytest

    from workpulse.jobs.simulate import simulate_staff

    assert simulate_staff(spark, small, n=7).count() == 7
    with pytest.raises(ValueError, match="Nowhere"):
        simulate_staff(spark, small, n=7, departments=["Nowhere"])
