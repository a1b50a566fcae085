"""Trailing time windows over activity.

Two bounds are in use: the analysis window excludes its lower bound, the
refresh window includes it.  Both stop at ``as_of`` so a run can be replayed.
The filters are plain comparisons against literals, so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.functions.time import as_timestamp, hours_before, utc_day


DAY_COLUMN = "start_date_day"


def _day_pruned(df: DataFrame, time_col: str, first, last) -> DataFrame:
    """Add the equivalent predicate on the day partition column, when there is one.

    The optimizer cannot derive a partition filter from a filter on the
    timestamp, so without this a day-foldered table would be listed and
    opened in full.
    """
    if time_col == "start_date" and DAY_COLUMN in df.columns:
        return df.where(F.col(DAY_COLUMN).between(utc_day(first), utc_day(last)))
    return df


def trailing_window(df: DataFrame, as_of, hours: int = 1, time_col: str = "start_date",
                    inclusive: bool = False) -> DataFrame:
    """Rows with ``as_of - hours < t <= as_of`` (``<=`` at both ends if inclusive).

    On a table foldered by event day, only the days the window touches are read.
    """
    t = F.col(time_col)
    lower = hours_before(as_of, hours)
    above = (t >= lower) if inclusive else (t > lower)
    return _day_pruned(df, time_col, lower, as_timestamp(as_of)).where(above & (t <= as_timestamp(as_of)))


def trailing_window_as_written(df: DataFrame, as_of, hours: int = 1,
                               time_col: str = "start_date") -> DataFrame:
    """The window as the original job applied it.

    Only rows on ``as_of``'s UTC date, started after ``as_of - hours``, with
    no upper bound.
    """
    t = F.col(time_col)
    day = utc_day(as_timestamp(as_of))
    on_day = (t >= F.to_timestamp(day)) & (t < F.to_timestamp(F.date_add(day, 1)))
    return _day_pruned(df, time_col, as_timestamp(as_of), as_timestamp(as_of)).where(
        (t > hours_before(as_of, hours)) & on_day)


def days_window(df: DataFrame, first_day, last_day, time_col: str = "start_date") -> DataFrame:
    """Rows whose UTC date of ``time_col`` lies in ``[first_day, last_day]``.

    Expressed as a half-open timestamp range so the bound is pushed to the scan.
    """
    t = F.col(time_col)
    lo = F.to_timestamp(F.lit(str(first_day)))
    hi = F.to_timestamp(F.date_add(F.lit(str(last_day)).cast("date"), 1))
    return df.where((t >= lo) & (t < hi))
