"""Column functions: time literals, durations, epoch units, partition values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workpulse.functions import time as T


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_time_literals_are_utc(spark):
    aware = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert one(spark, T.as_timestamp(aware)) == dt.datetime(2024, 3, 1, 10, 0)
    assert one(spark, T.as_timestamp("2024-03-01 10:00:00")) == dt.datetime(2024, 3, 1, 10, 0)
    with pytest.raises(ValueError):
        T.as_timestamp(dt.datetime(2024, 3, 1, 10, 0))
    assert one(spark, T.hours_before("2024-03-01 10:00:00", 3)) == dt.datetime(2024, 3, 1, 7, 0)


@pytest.mark.parametrize("start, end, minutes", [
    ("2024-01-15 00:10:00", "2024-01-15 00:12:30", 3),      # 2.5 rounds up
    ("2024-01-15 00:00:00.9", "2024-01-15 00:00:30.1", 1),  # 29.2 s over 30 whole seconds
    ("2024-01-15 00:00:00", "2024-01-15 00:00:29", 0),
    ("2024-01-15 00:12:30", "2024-01-15 00:10:00", -3),     # negative, away from zero
    ("2024-01-15 00:00:00", None, None),
])
def test_duration_minutes(spark, start, end, minutes):
    col = T.duration_minutes(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end)))
    assert one(spark, col) == minutes


def test_epoch_units_and_repair(spark):
    millis = 1705320000000
    assert one(spark, T.from_epoch(F.lit(millis), "ms")) == dt.datetime(2024, 1, 15, 12, 0)
    mislabelled = T.from_epoch(F.lit(millis), "us")
    assert one(spark, mislabelled) == dt.datetime(1970, 1, 20, 17, 42, 0)
    assert one(spark, T.repair_millis_as_micros(mislabelled)) == dt.datetime(2024, 1, 15, 12, 0)
    assert one(spark, T.repair_millis_as_micros(F.lit(None).cast("timestamp"))) is None
    assert one(spark, T.to_epoch(F.to_timestamp(F.lit("2024-01-15 12:00:00")), "ms")) == millis


def test_partition_values_are_zero_padded(spark):
    values = T.time_partition_values(F.to_timestamp(F.lit("2024-03-07 05:00:00")), "day")
    row = spark.range(1).select(*[c.alias(k) for k, c in values.items()]).first()
    assert tuple(row) == ("2024", "03", "07")
    assert list(T.time_partition_values(F.current_timestamp(), "year")) == ["year"]
    with pytest.raises(ValueError):
        T.time_partition_values(F.current_timestamp(), "week")


def test_window_bounds_columns(spark):
    df = T.with_window_bounds(spark.range(1), "2024-03-01 10:00:00", 2).first()
    assert (df["window_start"], df["window_end"]) == (dt.datetime(2024, 3, 1, 8, 0), dt.datetime(2024, 3, 1, 10, 0))
