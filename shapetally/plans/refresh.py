"""Bringing stored step reports up to date without computing every day again.

Rounds and states of tasks move on after a day was loaded, so its stored counts
go stale.  Only groups whose tasks changed since the load can differ: those are
found from the tasks' update times and computed again, everything else keeps
its stored rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally import schemas
from shapetally.functions.scalar import reporting_date, timestamp_ntz_literal
from shapetally.operators.filters import Days, in_projects, project_filter, reporting_windows, step_filter
from shapetally.operators.joins import join_step
from shapetally.plans.reports import (
    STEPS,
    ReportScope,
    calendar_windows,
    counted_submissions,
    shape_rows,
    step_report,
)
from shapetally.plans.stored import latest_loads, load_times
from shapetally.session import materialize
from shapetally.sources.tables import SourceTables

# What one refresh decides about as a whole: a step, day, project and task reference.
GROUP = ["step", "submission_date", "project_id", "task_id"]


@dataclass(frozen=True)
class Refresh:
    """Report rows after a refresh, and the (day, step) pairs that hold changed groups."""

    rows: DataFrame
    pairs: DataFrame


def stale_groups(
    tables: SourceTables, updates: DataFrame, loads: DataFrame, scope: ReportScope, windows: list[Days]
) -> DataFrame:
    """Groups with a submission whose task changed after the group's day was loaded.

    ``updates`` holds each task's ``last_update_timestamp``; without one, a task
    counts as changed.  Submissions of every round and tasks in every state
    matter, because an update may have moved them out of or into the report.
    """
    submissions = reporting_windows(
        project_filter(tables.submission, scope.project_ids), "timestamp", windows,
        scope.offset_minutes, tables.day_partitions.get("submission"),
    )
    # One row per task and day, so a task with very many submissions is small before it is joined.
    present = join_step(submissions, step_filter(tables.step, *STEPS), keep_ordinal=True).select(
        F.col("ordinal").cast("int").alias("step"),
        reporting_date("timestamp", scope.offset_minutes).alias("submission_date"),
        "project_id", F.col("task_string_id").alias("task_id"), F.col("task_id").alias("_task"),
    ).distinct()
    earliest = loads.agg(F.min("loaded")).first()[0]
    changed = F.col("last_update_timestamp")
    updates = updates.where(changed.isNull() | (changed > timestamp_ntz_literal(earliest or dt.datetime.min)))
    recent = present.join(loads, ["step", "submission_date"]).join(updates, F.col("_task") == F.col("id"))
    return recent.where(changed.isNull() | (changed > F.col("loaded"))).select(*GROUP).distinct()


def refresh_step_reports(
    tables: SourceTables, updates: DataFrame, stored: DataFrame, scope: ReportScope | None = None
) -> Refresh:
    """The latest stored report rows, with the groups that changed computed again.

    ``stored`` holds the loads of both step reports (with ``step``), repeated
    loads and rows included.  The result has one row per report row, with
    ``refreshed``.  A changed group may lose all its rows or gain its first
    ones; days that were never loaded are not added.
    """
    scope = scope or ReportScope.of()
    loads = materialize(load_times(stored))
    days = loads.select(F.col("submission_date").alias("day"))
    windows = calendar_windows(days)
    if not windows:
        empty = stored.sparkSession.createDataFrame([], schemas.STEP_REPORT)
        return Refresh(empty.withColumn("refreshed", F.lit(False)), empty.select(F.col("submission_date").alias("day"), "step"))
    stale = materialize(stale_groups(tables, updates, loads, scope, windows))
    pairs = materialize(stale.select(F.col("submission_date").alias("day"), "step").distinct())

    # Only days with changed groups are read again, and only those groups' submissions go on.
    windows = calendar_windows(pairs) or [(dt.date.min, dt.date.min)]
    submissions = counted_submissions(tables, scope, windows, ordinals=STEPS, with_ordinal=True)
    group = stale.select(*[F.col(c).alias(f"_{c}") for c in GROUP])
    same = (
        (F.col("ordinal") == F.col("_step")) & (F.col("reporting_day") == F.col("_submission_date"))
        & (F.col("project_id") == F.col("_project_id")) & F.col("task_string_id").eqNullSafe(F.col("_task_id"))
    )
    wanted = submissions.join(group, same, "left_semi").withColumn("step", F.col("ordinal").cast("int"))
    fresh = step_report(shape_rows(tables, scope, wanted, windows))

    names = schemas.STEP_REPORT.fieldNames()
    latest = latest_loads(stored, extra_keys=["step"]).where(in_projects(F.col("project_id").cast("long"), scope.project_ids))
    old = latest.select(*names).distinct()
    replaced = group.withColumn("_project_id", F.col("_project_id").cast("string"))
    kept = old.join(replaced, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP], "left_anti")
    rows = fresh.select(*names, F.lit(True).alias("refreshed")).unionByName(kept.select(*names, F.lit(False).alias("refreshed")))
    return Refresh(materialize(rows), pairs)
