"""Projections, filters and predicates of the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapetally.functions.scalar import (
    DAY_OFFSET_MINUTES,
    date_literal,
    day_bounds,
    timestamp_ntz_literal,
)

# Task states whose submissions the reports count.  Compared exactly: case
# and blanks matter.
COUNTED_STATES: tuple[str, ...] = (
    "acknowledged",
    "approved",
    "completed",
    "delivered",
    "in progress",
)

# Load times are stamped with the wall clock of this zone.
INGESTION_TIME_ZONE = "Africa/Nairobi"


def in_projects(column: Column | str, project_ids: Iterable[int] | None) -> Column:
    """The project-scope predicate; ``None`` means every (non-NULL) project."""
    col = F.col(column) if isinstance(column, str) else column
    if project_ids is None:
        return col.isNotNull()
    return col.isin([int(p) for p in project_ids])


def project_filter(
    df: DataFrame, project_ids: Iterable[int] | None, column: str = "project_id"
) -> DataFrame:
    """Keep rows whose project is in scope.  Each table is tested on its own."""
    return df.where(in_projects(column, project_ids))


# A range of reporting days: the first one and the one after the last.
Days = tuple[dt.date | None, dt.date | None]


def reporting_window(
    df: DataFrame,
    ts_col: str,
    start: dt.date | None,
    end: dt.date | None,
    offset_minutes: int = DAY_OFFSET_MINUTES,
    day_col: str | None = None,
) -> DataFrame:
    """Keep rows whose reporting day lies in ``[start, end)``."""
    return reporting_windows(df, ts_col, [(start, end)], offset_minutes, day_col)


def reporting_windows(
    df: DataFrame,
    ts_col: str,
    windows: Sequence[Days],
    offset_minutes: int = DAY_OFFSET_MINUTES,
    day_col: str | None = None,
) -> DataFrame:
    """Keep rows whose reporting day lies in one of the ranges ``[start, end)``.

    The offset is applied to the bounds, so the scan sees ``ts >= a AND ts < b``
    and can skip row groups.  ``day_col``, a DATE partition column holding the
    UTC date of ``ts``, is bounded by the UTC dates of ``a`` and ``b`` as well,
    so whole partitions are pruned.  ``None`` leaves that side open.
    """
    ranges = [_range_conditions(ts_col, start, end, offset_minutes, day_col) for start, end in windows]
    if not all(ranges):
        return df  # a range without bounds holds every row
    return df.where(reduce(or_, [reduce(and_, conds) for conds in ranges]))


def _range_conditions(
    ts_col: str, start: dt.date | None, end: dt.date | None, offset_minutes: int, day_col: str | None
) -> list[Column]:
    offset = dt.timedelta(minutes=offset_minutes)
    conds = []
    if start is not None:
        lo, _ = day_bounds(start, offset_minutes=offset_minutes)
        conds.append(F.col(ts_col) >= lo)
        if day_col:
            first = (dt.datetime.combine(start, dt.time()) + offset).date()
            conds.append(F.col(day_col) >= date_literal(first))
    if end is not None:
        hi, _ = day_bounds(end, offset_minutes=offset_minutes)
        conds.append(F.col(ts_col) < hi)
        if day_col:
            last_instant = dt.datetime.combine(end, dt.time()) + offset - dt.timedelta(microseconds=1)
            conds.append(F.col(day_col) <= date_literal(last_instant.date()))
    return conds


def state_filter(
    tasks: DataFrame, states: Sequence[str] = COUNTED_STATES, column: str = "state"
) -> DataFrame:
    """Keep tasks in a counted state."""
    return tasks.where(F.col(column).isin(list(states)))


def step_filter(steps: DataFrame, *ordinals: int) -> DataFrame:
    """Pick the workflow steps with one of the given ordinals."""
    return steps.where(F.col("ordinal").isin([int(n) for n in ordinals]))


def current_round(
    submissions: DataFrame,
    tasks: DataFrame,
    task_col: str = "task_id",
    round_col: str = "round",
) -> DataFrame:
    """Keep submissions whose round equals their task's current round.

    A semi join on (task id, round): NULL rounds never match and a task can
    neither repeat nor add submission rows.
    """
    current = tasks.select(
        F.col("id").alias("_task_id"), F.col("round").alias("_task_round")
    ).where(F.col("_task_round").isNotNull())
    cond = (F.col(task_col) == F.col("_task_id")) & (
        F.col(round_col) == F.col("_task_round")
    )
    return submissions.join(current, cond, "left_semi")


def conform_report(df: DataFrame) -> DataFrame:
    """Select, rename and type the six report columns."""
    return df.select(
        F.col("project_id").cast("string").alias("project_id"),
        F.col("reporting_day").cast("date").alias("submission_date"),
        F.col("task_string_id").cast("string").alias("task_id"),
        F.col("shape_name").cast("string").alias("shape_type"),
        F.col("submissions").cast("long").alias("last_submission_count"),
        F.col("shapes").cast("long").alias("last_submission_shape_count"),
    )


def wall_clock_now(tz: str = INGESTION_TIME_ZONE) -> dt.datetime:
    """The current wall-clock time in a zone, without the zone."""
    return dt.datetime.now(ZoneInfo(tz)).replace(tzinfo=None)


def ingestion_stamp(
    df: DataFrame,
    tz: str = INGESTION_TIME_ZONE,
    now: dt.datetime | None = None,
    column: str = "ingestion_timestamp",
) -> DataFrame:
    """Add one load time, the same literal on every row of the run."""
    stamp = now if now is not None else wall_clock_now(tz)
    return df.withColumn(column, timestamp_ntz_literal(stamp))
