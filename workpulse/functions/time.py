"""Time expressions on UTC timestamps.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Callers run the session in UTC (see ``workpulse.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def as_timestamp(value) -> Column:
    """A timestamp literal from text (read as UTC) or an aware datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            raise ValueError("pass an aware datetime or a UTC text timestamp")
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def as_date(value) -> Column:
    """A date literal from text or a ``datetime.date``."""
    if isinstance(value, Column):
        return value
    return F.to_date(F.lit(str(value)))


def hours_before(as_of, hours: int) -> Column:
    """``as_of`` minus ``hours`` whole hours (the lower window bound)."""
    return as_timestamp(as_of) - F.make_dt_interval(hours=F.lit(int(hours)))


def normalize_times(df, *cols: str):
    """Cast interval endpoints to timestamps; unparsable text becomes null.

    ``try_cast`` keeps bad values from failing the job under ANSI mode.
    """
    for c in cols:
        df = df.withColumn(c, F.col(c).try_cast("timestamp"))
    return df


def with_window_bounds(df, as_of, hours: int, start_col: str = "window_start", end_col: str = "window_end"):
    """Add the bounds of the trailing window ``(as_of - hours, as_of]`` as columns."""
    return df.withColumn(start_col, hours_before(as_of, hours)).withColumn(end_col, as_timestamp(as_of))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("bigint")


def duration_minutes(start: Column, end: Column) -> Column:
    """Duration as the reports count it.

    Both endpoints are cut to whole epoch seconds, then the difference in
    minutes is rounded half away from zero, in exact integer arithmetic.  Null
    when either time is null; negative durations are kept.
    """
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return (F.signum(seconds).cast("bigint") * F.floor((F.abs(seconds) + 30) / 60).cast("bigint")).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(ts)


def hour_start(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.date_trunc("hour", ts)


def one_hour() -> Column:
    return F.make_dt_interval(hours=F.lit(1))


def hour_end(ts: Column) -> Column:
    """The first whole UTC hour at or after a timestamp."""
    return F.when(hour_start(ts) == ts, ts).otherwise(hour_start(ts) + one_hour())


def time_partition_values(ts: Column, granularity: str = "day") -> dict[str, Column]:
    """Zero-padded UTC folder values: year, plus month and day as granularity asks."""
    values = {"year": F.date_format(ts, "yyyy")}
    if granularity in ("month", "day", "hour"):
        values["month"] = F.date_format(ts, "MM")
    if granularity in ("day", "hour"):
        values["day"] = F.date_format(ts, "dd")
    if granularity == "hour":
        values["hour"] = F.date_format(ts, "HH")
    if granularity not in ("year", "month", "day", "hour"):
        raise ValueError(f"unknown granularity {granularity!r}")
    return values


def from_epoch(value: Column, unit: str) -> Column:
    """Timestamp from an epoch number in ``unit`` (s, ms or us)."""
    if unit == "s":
        return F.timestamp_seconds(value)
    if unit == "ms":
        return F.timestamp_millis(value)
    if unit == "us":
        return F.timestamp_micros(value)
    raise ValueError(f"unknown epoch unit {unit!r}")


def to_epoch(ts: Column, unit: str) -> Column:
    """Epoch number of a timestamp in ``unit`` (s, ms or us)."""
    if unit == "s":
        return F.unix_seconds(ts)
    if unit == "ms":
        return F.unix_millis(ts)
    if unit == "us":
        return F.unix_micros(ts)
    raise ValueError(f"unknown epoch unit {unit!r}")


def repair_millis_as_micros(ts: Column, cutoff="1971-01-01 00:00:00") -> Column:
    """Undo epoch milliseconds stored in a microsecond field.

    A value before ``cutoff`` is taken to hold milliseconds: its stored count is
    multiplied by 1000.  Later values and nulls pass unchanged.
    """
    return F.when(ts < as_timestamp(cutoff), F.timestamp_micros(F.unix_micros(ts) * 1000)).otherwise(ts)
