"""Date series and the backfill step calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally.functions.scalar import parse_day


def date_series(
    ranges: DataFrame, start_col: str, end_col: str, day_col: str = "day"
) -> DataFrame:
    """One row per day of each range, both ends included.

    Ranges with a NULL end or a start after the end give no rows (``sequence``
    would count down for those).
    """
    valid = ranges.where(
        F.col(start_col).isNotNull()
        & F.col(end_col).isNotNull()
        & (F.col(start_col) <= F.col(end_col))
    )
    days = F.sequence(F.col(start_col), F.col(end_col), F.make_interval(days=F.lit(1)))
    return valid.withColumn(day_col, F.explode(days)).drop(start_col, end_col)


def step_calendar(ranges: DataFrame) -> DataFrame:
    """Expand backfill windows into (range_id, step, day) rows.

    Dates are read after trimming blanks as ``yyyy-M-d``; an invalid date or a
    NULL step drops the window.  Steps are kept as given and overlapping
    windows each give their rows.
    """
    parsed = ranges.select(
        F.col("range_id").cast("long").alias("range_id"),
        F.col("step").cast("int").alias("step"),
        parse_day("start_date", trim=True).alias("_start"),
        parse_day("end_date", trim=True).alias("_end"),
    ).where(F.col("step").isNotNull())
    return date_series(parsed, "_start", "_end").select("range_id", "step", "day")


def step_day_pairs(calendar: DataFrame, steps=(1, 2)) -> DataFrame:
    """The distinct (day, step) pairs of a calendar for the given steps."""
    return (
        calendar.where(F.col("step").isin(list(steps)))
        .select("day", "step")
        .distinct()
    )
