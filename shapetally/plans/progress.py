"""Workflow progress views over submissions and tasks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally.functions.scalar import micros_between
from shapetally.operators.filters import COUNTED_STATES, state_filter
from shapetally.plans.reports import ReportScope, _as_date, counted_submissions
from shapetally.sources.tables import SourceTables


def task_round_progress(tables: SourceTables) -> DataFrame:
    """Per (task, round) of the submissions: how many, when, and whether current.

    Submissions are aggregated first (partially, map-side), so the join with
    the tasks sees one row per (task, round) even for a task that receives a
    large share of all submissions.
    """
    per_round = (
        tables.submission.where(F.col("task_id").isNotNull() & F.col("round").isNotNull())
        .groupBy("task_id", "round")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    current = tables.task.select(
        F.col("id").alias("_task_id"), F.col("round").alias("_task_round")
    ).where(F.col("_task_round").isNotNull()).withColumn("_current", F.lit(True))
    joined = per_round.join(
        current,
        (F.col("task_id") == F.col("_task_id")) & (F.col("round") == F.col("_task_round")),
        "left",
    )
    return joined.select(
        F.col("task_id").cast("long").alias("task_id"),
        F.col("round").cast("int").alias("round"),
        F.col("submissions").cast("long").alias("submissions"),
        "first_time",
        "last_time",
        F.coalesce(F.col("_current"), F.lit(False)).alias("is_current"),
    )


def tasks_without_current_submission(
    tables: SourceTables, states: Iterable[str] = COUNTED_STATES
) -> DataFrame:
    """Counted tasks whose current round has no submission yet."""
    tasks = state_filter(tables.task, tuple(states)).where(F.col("round").isNotNull())
    # Distinct (task, round) pairs fold a hot task's many submissions map-side.
    handed_in = (
        tables.submission.where(F.col("task_id").isNotNull() & F.col("round").isNotNull())
        .select(F.col("task_id").alias("_task_id"), F.col("round").alias("_round"))
        .distinct()
    )
    missing = tasks.join(
        handed_in,
        (F.col("id") == F.col("_task_id")) & (F.col("round") == F.col("_round")),
        "left_anti",
    )
    return missing.select(
        F.col("id").alias("task_id"), "project_id", F.col("round").cast("int").alias("round"), "state"
    )


def step_handoff_lag(tables: SourceTables) -> DataFrame:
    """Per (task, round): first step-1 and first step-2 submission and the lag."""
    ordinals = tables.step.select(F.col("id").alias("_step_id"), "ordinal")
    subs = tables.submission.where(
        F.col("task_id").isNotNull() & F.col("round").isNotNull()
    ).join(ordinals, F.col("step_id") == F.col("_step_id"), "inner")
    firsts = (
        subs.where(F.col("ordinal").isin(1, 2))
        .groupBy("task_id", "round")
        .agg(
            F.min(F.when(F.col("ordinal") == 1, F.col("timestamp"))).alias("first_step1"),
            F.min(F.when(F.col("ordinal") == 2, F.col("timestamp"))).alias("first_step2"),
        )
        .where(F.col("first_step1").isNotNull() & F.col("first_step2").isNotNull())
    )
    return firsts.select(
        F.col("task_id").cast("long").alias("task_id"),
        F.col("round").cast("int").alias("round"),
        "first_step1",
        "first_step2",
        micros_between("first_step2", "first_step1").alias("lag_us"),
    )


def approx_daily_submission_counts(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    start: dt.date | str | None,
    end: dt.date | str | None,
    lg_config_k: int = 14,
) -> DataFrame:
    """Approximate distinct counted submissions and tasks per project and day.

    Each group keeps a mergeable HyperLogLog sketch (Apache DataSketches).  A
    sketch stays a short exact list while its group is small and grows to at
    most ``2**lg_config_k`` registers, so map-side partial sketches stay
    compact even when every task touches every (project, day) group, and the
    ids themselves are never shuffled.  At ``lg_config_k=14`` the relative
    standard error is about 0.8%, putting a 5% bound at some six errors.
    """
    scope = ReportScope.of(project_ids)
    subs = counted_submissions(tables, scope, [(_as_date(start), _as_date(end))])
    out = subs.groupBy("project_id", "reporting_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("submission_id", lg_config_k)).alias("submissions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("task_id", lg_config_k)).alias("tasks"),
    )
    return out.select(
        F.col("project_id").cast("long").alias("project_id"),
        "reporting_day",
        F.col("submissions").cast("long").alias("submissions"),
        F.col("tasks").cast("long").alias("tasks"),
    )
