"""The submission and shape reports.

Every report follows the same counting rules:

* a submission counts when its own project, its task's project and (for the
  step reports) its step's project are in scope -- each table is tested on its
  own, project ids are never compared with each other;
* its task is in a counted state and its round equals the task's current
  round (NULL never matches);
* its reporting day (timestamp minus 3 h 30 min) is the requested day or lies
  in the requested range;
* its answers are those with its id, a project in scope and exactly its
  timestamp, and their shape rows are those with that same timestamp; a
  submission without answers, or an answer without shapes, gives a NULL shape;
* the submission count is distinct per group and the shape count sums each
  (task, submission, answer, shape) key once, however often the joins repeat
  it, with 0 shown as NULL; two different counts for one key fail the job.

The plan is declared once and Catalyst does the rest: time bounds and project
lists reach the Parquet scans as pushed filters, only the needed columns are
read, and adaptive execution picks broadcast or sort-merge joins from measured
sizes and splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapetally.functions.scalar import (
    DAY_OFFSET_MINUTES,
    composite_key,
    key_fingerprint,
    next_day,
    reporting_date,
)
from shapetally.operators.aggregates import by_submission, group_report, keyed_values
from shapetally.operators.filters import (
    COUNTED_STATES,
    Days,
    conform_report,
    current_round,
    project_filter,
    reporting_windows,
    state_filter,
    step_filter,
)
from shapetally.operators.joins import join_answers, join_shapes, join_step
from shapetally.operators.ordering import top_rows
from shapetally.sources.tables import SourceTables

REPORT_GROUP = ["project_id", "reporting_day", "task_string_id", "shape_name"]

# Ordinals of the workflow steps that have a report of their own.
STEPS = (1, 2)


@dataclass(frozen=True)
class ReportScope:
    """What a report counts.

    ``project_ids`` of ``None`` means every project (any non-NULL id).
    """

    project_ids: tuple[int, ...] | None = None
    states: tuple[str, ...] = COUNTED_STATES
    offset_minutes: int = DAY_OFFSET_MINUTES

    @staticmethod
    def of(project_ids: Iterable[int] | None = None, **kwargs) -> "ReportScope":
        ids = None if project_ids is None else tuple(int(p) for p in project_ids)
        return ReportScope(project_ids=ids, **kwargs)


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    year, month, day = (int(part) for part in str(value).strip().split("-"))
    return dt.date(year, month, day)


def counted_submissions(
    tables: SourceTables,
    scope: ReportScope,
    windows: Sequence[Days],
    ordinals: Iterable[int] | None = None,
    with_ordinal: bool = False,
) -> DataFrame:
    """Submissions the reports count, with their reporting day.

    ``ordinals`` keeps only submissions of an in-scope step with one of those
    ordinals, and ``with_ordinal`` adds it; without ``ordinals`` there is no
    step condition at all.  The few steps are met first, so only wanted
    submissions are shuffled to meet their tasks.
    """
    ids = scope.project_ids
    in_window = reporting_windows(
        project_filter(tables.submission, ids),
        "timestamp",
        windows,
        scope.offset_minutes,
        tables.day_partitions.get("submission"),
    )
    subs = in_window.select(
        F.col("id").alias("submission_id"),
        "project_id",
        "task_id",
        "task_string_id",
        "step_id",
        "round",
        "timestamp",
    )
    tasks = state_filter(project_filter(tables.task, ids), scope.states)
    if ordinals is None:
        subs = current_round(subs, tasks)
    else:
        steps = step_filter(project_filter(tables.step, ids), *ordinals)
        subs = current_round(join_step(subs, steps), tasks)
        if with_ordinal:
            subs = join_step(subs, steps, keep_ordinal=True)
    return subs.withColumn(
        "reporting_day", reporting_date("timestamp", scope.offset_minutes)
    )


def shape_rows(
    tables: SourceTables,
    scope: ReportScope,
    submissions: DataFrame,
    windows: Sequence[Days],
) -> DataFrame:
    """Counted submissions joined to their answers and shape rows.

    Both right sides are cut to scope before the left joins (project for the
    answers, the time windows for both), so a submission without a match keeps
    its row with a NULL answer or shape.
    """
    answers = reporting_windows(
        project_filter(tables.answer, scope.project_ids),
        "submission_date",
        windows,
        scope.offset_minutes,
        tables.day_partitions.get("answer"),
    ).select("submission_id", "submission_date", "answer_id")
    shapes = reporting_windows(
        tables.answer_to_shape,
        "submission_date",
        windows,
        scope.offset_minutes,
        tables.day_partitions.get("answer_to_shape"),
    ).select("answer_id", "submission_date", "shape_name", "count")
    return join_shapes(join_answers(submissions, answers), shapes)


def _report(rows: DataFrame, extra_group: list[str] | None = None) -> DataFrame:
    group = [*(extra_group or []), *REPORT_GROUP]
    return group_report(rows, group)


def daily_step_report(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    day: dt.date | str,
    step: int,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Current-round submissions of one workflow step on one reporting day.

    One row per (project, day, task reference, shape type) with the distinct
    submission count and the once-per-key shape total.
    """
    scope = scope or ReportScope.of(project_ids)
    day = _as_date(day)
    end = next_day(day)
    subs = counted_submissions(tables, scope, [(day, end)], ordinals=[int(step)])
    rows = shape_rows(tables, scope, subs, [(day, end)])
    return conform_report(_report(rows))


def range_report(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    start: dt.date | str | None,
    end: dt.date | str | None,
    scope: ReportScope | None = None,
) -> DataFrame:
    """The report over reporting days ``[start, end)`` for all workflow steps.

    There is no step condition: submissions of any ordinal, of unknown steps
    and without a step all count.  ``None`` leaves a side of the range open.
    """
    scope = scope or ReportScope.of(project_ids)
    start, end = _as_date(start), _as_date(end)
    subs = counted_submissions(tables, scope, [(start, end)])
    rows = shape_rows(tables, scope, subs, [(start, end)])
    return conform_report(_report(rows))


def calendar_windows(pairs: DataFrame, most: int = 32) -> list[Days]:
    """The days of a (day, step) calendar as ranges ``[first, day after the last)``.

    They become literal time filters on the scans, so days between two distant
    requests are not read.  A calendar with more than ``most`` runs of days is
    split at its widest gaps; the few days between are dropped by the join with
    the calendar.
    """
    days = pairs.select("day").where(F.col("day").isNotNull()).distinct()
    in_order = Window.orderBy("day")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (
        days.select("day", F.lag("day").over(in_order).alias("before"), F.max("day").over(everything).alias("last"))
        .withColumn("gap", F.datediff("day", "before"))
        .where("gap is null or gap > 1")
        .orderBy(F.col("gap").desc_nulls_first(), "day")
        .limit(most)
        .collect()
    )
    starts.sort(key=lambda row: row["day"])
    ends = [row["before"] for row in starts[1:]] + [row["last"] for row in starts[:1]]
    return [(row["day"], next_day(end)) for row, end in zip(starts, ends)]


def backfill_rows(
    tables: SourceTables,
    scope: ReportScope,
    pairs: DataFrame,
) -> DataFrame:
    """Shape rows of every (day, step) pair of a calendar, in one plan.

    Submissions take the ordinal of their in-scope step and are kept when
    (reporting day, ordinal) is a calendar pair; the ordinal becomes ``step``.
    """
    windows = calendar_windows(pairs) or [(dt.date.min, dt.date.min)]
    subs = counted_submissions(tables, scope, windows, ordinals=STEPS, with_ordinal=True)
    wanted = pairs.select(
        F.col("day").alias("_cal_day"), F.col("step").cast("int").alias("_cal_step")
    )
    subs = subs.join(
        wanted,
        (F.col("reporting_day") == F.col("_cal_day"))
        & (F.col("ordinal") == F.col("_cal_step")),
        "left_semi",
    ).withColumn("step", F.col("ordinal").cast("int"))
    return shape_rows(tables, scope, subs, windows)


def step_report(rows: DataFrame) -> DataFrame:
    """Report rows of shape rows that carry the ``step`` they belong to."""
    report = _report(rows, extra_group=["step"])
    return report.select(
        F.col("step").cast("int").alias("step"),
        F.col("project_id").cast("string").alias("project_id"),
        F.col("reporting_day").alias("submission_date"),
        F.col("task_string_id").alias("task_id"),
        F.col("shape_name").alias("shape_type"),
        F.col("submissions").cast("long").alias("last_submission_count"),
        F.col("shapes").cast("long").alias("last_submission_shape_count"),
    )


def backfill_report(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    pairs: DataFrame,
    scope: ReportScope | None = None,
) -> DataFrame:
    """The daily step report for every (day, step) pair, as one job.

    ``pairs`` holds distinct ``day`` (DATE) and ``step`` values; the result is
    the union of the per-pair daily reports with a ``step`` column.
    """
    scope = scope or ReportScope.of(project_ids)
    return step_report(backfill_rows(tables, scope, pairs))


def backfill_row_counts(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    pairs: DataFrame,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Report rows per calendar (day, step), zero included.

    Counts the distinct report keys; shape totals play no part.
    """
    scope = scope or ReportScope.of(project_ids)
    keys = backfill_rows(tables, scope, pairs).select("step", *REPORT_GROUP).distinct()
    counts = keys.groupBy(
        F.col("step").alias("_step"), F.col("reporting_day").alias("_day")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    joined = pairs.select(F.col("step").cast("int").alias("step"), "day").join(
        counts,
        (F.col("step") == F.col("_step")) & (F.col("day") == F.col("_day")),
        "left",
    )
    return joined.select(
        "step", "day", F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("row_count")
    )


def top_report_rows(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    start: dt.date | str | None,
    end: dt.date | str | None,
    n: int = 5000,
) -> DataFrame:
    """The first ``n`` range-report rows, largest submission counts first."""
    return top_rows(range_report(tables, project_ids, start, end), n)


def report_detail(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    start: dt.date | str | None,
    end: dt.date | str | None,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Each counted (submission, answer, shape type) beneath the range report.

    ``shape_count`` is the key's count (NULL when it is NULL or no shape
    matched); summing it per report group gives the range report's shape
    count.  Two different counts for one key fail the job.
    """
    scope = scope or ReportScope.of(project_ids)
    start, end = _as_date(start), _as_date(end)
    subs = counted_submissions(tables, scope, [(start, end)])
    rows = shape_rows(tables, scope, subs, [(start, end)])
    group = ["project_id", "reporting_day", "task_id", "task_string_id"]
    keys = ["submission_id", "answer_id", "shape_name"]
    value = F.coalesce(F.col("count"), F.lit(0))
    per_key = by_submission(rows).groupBy(*group, *keys).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.max("count").alias("_raw")
    )
    conflict = F.raise_error(
        F.concat(
            F.lit("conflicting values for one key: "),
            F.to_json(F.struct(*[F.col(k) for k in keys])),
        )
    )
    shape_count = (
        F.when(F.col("_lo") != F.col("_hi"), conflict)
        .when(F.col("_raw").isNull(), F.lit(None))
        .otherwise(F.col("_lo"))
    )
    return per_key.select(
        F.col("project_id").cast("long").alias("project_id"),
        "reporting_day",
        F.col("task_id").cast("long").alias("task_id"),
        "task_string_id",
        F.col("submission_id").cast("long").alias("submission_id"),
        F.col("answer_id").cast("long").alias("answer_id"),
        "shape_name",
        shape_count.cast("long").alias("shape_count"),
    )


def project_day_summary(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    start: dt.date | str | None,
    end: dt.date | str | None,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Per project, reporting day and step ordinal: submissions, tasks, shapes.

    Counting follows the range report.  The ordinal is that of the
    submission's step, NULL for a NULL or unknown step; shapes are 0, not
    NULL, when there are none.
    """
    scope = scope or ReportScope.of(project_ids)
    start, end = _as_date(start), _as_date(end)
    subs = counted_submissions(tables, scope, [(start, end)])
    ordinals = tables.step.select(
        F.col("id").alias("_step_id"), F.col("ordinal").alias("ordinal")
    )
    subs = subs.join(ordinals, F.col("step_id") == F.col("_step_id"), "left").drop(
        "_step_id"
    )
    rows = shape_rows(tables, scope, subs, [(start, end)])
    group = ["project_id", "reporting_day", "ordinal"]
    per_key = keyed_values(
        by_submission(rows), group, ["task_id", "submission_id", "answer_id", "shape_name"], "count"
    )
    per_submission = per_key.groupBy(*group, "submission_id", "task_id").agg(
        F.sum("value").alias("_sub_total")
    )
    out = per_submission.groupBy(*group).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("task_id").alias("tasks"),
        F.sum("_sub_total").alias("shapes"),
    )
    return out.select(
        F.col("project_id").cast("long").alias("project_id"),
        "reporting_day",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("submissions").cast("long").alias("submissions"),
        F.col("tasks").cast("long").alias("tasks"),
        F.coalesce(F.col("shapes"), F.lit(0)).cast("long").alias("shapes"),
    )


def shape_type_daily_totals(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    start: dt.date | str | None,
    end: dt.date | str | None,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Per project, reporting day and shape type across all tasks."""
    scope = scope or ReportScope.of(project_ids)
    start, end = _as_date(start), _as_date(end)
    subs = counted_submissions(tables, scope, [(start, end)])
    rows = shape_rows(tables, scope, subs, [(start, end)])
    group = ["project_id", "reporting_day", "shape_name"]
    out = group_report(rows, group)
    return out.select(
        F.col("project_id").cast("long").alias("project_id"),
        "reporting_day",
        F.col("shape_name").alias("shape_type"),
        F.col("submissions").cast("long").alias("submissions"),
        F.col("shapes").cast("long").alias("shapes"),
    )


def shape_key_fingerprint(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    day: dt.date | str,
    step: int,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Each counted shape key of a daily step report with its MD5 fingerprint.

    ``key_text`` concatenates task id, submission id, answer id and shape name
    without a separator (NULL parts left out); the digest's first and last 16
    hex digits become two signed 64-bit integers.
    """
    scope = scope or ReportScope.of(project_ids)
    day = _as_date(day)
    end = next_day(day)
    subs = counted_submissions(tables, scope, [(day, end)], ordinals=[int(step)])
    rows = shape_rows(tables, scope, subs, [(day, end)])
    keys = by_submission(rows).select("task_id", "submission_id", "answer_id", "shape_name").distinct()
    text = composite_key("task_id", "submission_id", "answer_id", "shape_name")
    keyed = keys.withColumn("key_text", text)
    high, low = key_fingerprint("key_text")
    return keyed.select(
        F.col("task_id").cast("long").alias("task_id"),
        F.col("submission_id").cast("long").alias("submission_id"),
        F.col("answer_id").cast("long").alias("answer_id"),
        "shape_name",
        "key_text",
        high.alias("hash_hi"),
        low.alias("hash_lo"),
    )


def step_pair_report(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    start: dt.date | str | None,
    end: dt.date | str | None,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Step 1 and step 2 daily reports side by side, one row per report key.

    For every (project, reporting day, task reference, shape type) that either
    step reports, the step-1 and step-2 submission and shape counts, each
    computed by the daily step report's rules (NULL where that step has no
    row).  Both steps come from one scan and one aggregation; the steps are
    then folded into columns by a second, small aggregation over report rows.
    """
    scope = scope or ReportScope.of(project_ids)
    start, end = _as_date(start), _as_date(end)
    subs = counted_submissions(tables, scope, [(start, end)], ordinals=STEPS, with_ordinal=True)
    rows = shape_rows(tables, scope, subs, [(start, end)])
    per_step = _report(rows, extra_group=["ordinal"])

    def pick(step: int, measure: str) -> F.Column:
        return F.max(F.when(F.col("ordinal") == step, F.col(measure)))

    side_by_side = per_step.groupBy(*REPORT_GROUP).agg(
        pick(1, "submissions").alias("step1_submission_count"),
        pick(1, "shapes").alias("step1_shape_count"),
        pick(2, "submissions").alias("step2_submission_count"),
        pick(2, "shapes").alias("step2_shape_count"),
    )
    return side_by_side.select(
        F.col("project_id").cast("string").alias("project_id"),
        F.col("reporting_day").alias("submission_date"),
        F.col("task_string_id").alias("task_id"),
        F.col("shape_name").alias("shape_type"),
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "step1_submission_count",
                "step1_shape_count",
                "step2_submission_count",
                "step2_shape_count",
            )
        ],
    )


def dashboard_views(
    tables: SourceTables,
    project_ids: Iterable[int] | None,
    start: dt.date | str | None,
    end: dt.date | str | None,
) -> dict[str, DataFrame]:
    """The range report, shape-type totals and project-day summary in one pass.

    The sources are scanned and joined once; each (submission, answer,
    shape) key's value is fixed once and stored in the shared folder, and the
    three views are small aggregations over those stored keys.  Each view
    equals the one computed on its own.
    """
    from shapetally.session import materialize

    scope = ReportScope.of(project_ids)
    start, end = _as_date(start), _as_date(end)
    subs = counted_submissions(tables, scope, [(start, end)])
    ordinals = tables.step.select(F.col("id").alias("_step_id"), F.col("ordinal").alias("ordinal"))
    subs = subs.join(ordinals, F.col("step_id") == F.col("_step_id"), "left").drop("_step_id")
    rows = shape_rows(tables, scope, subs, [(start, end)])
    group = ["project_id", "reporting_day", "task_string_id", "ordinal"]
    keys = ["task_id", "submission_id", "answer_id", "shape_name"]
    per_key = materialize(keyed_values(by_submission(rows), group, keys, "count"))

    def per_submission(cols: list[str]) -> DataFrame:
        return per_key.groupBy(*cols, "submission_id", "task_id").agg(F.sum("value").alias("_t"))

    report = (
        per_submission(REPORT_GROUP)
        .groupBy(*REPORT_GROUP)
        .agg(F.count(F.lit(1)).alias("submissions"), F.sum("_t").alias("shapes"))
        .withColumn("submissions", F.nullif("submissions", F.lit(0)))
        .withColumn("shapes", F.nullif("shapes", F.lit(0)))
    )
    shape_group = ["project_id", "reporting_day", "shape_name"]
    shape_totals = (
        per_submission(shape_group)
        .groupBy(*shape_group)
        .agg(F.count(F.lit(1)).alias("submissions"), F.sum("_t").alias("shapes"))
    )
    day_group = ["project_id", "reporting_day", "ordinal"]
    by_day = (
        per_key.groupBy(*day_group, "submission_id", "task_id")
        .agg(F.sum("value").alias("_t"))
        .groupBy(*day_group)
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_distinct("task_id").alias("tasks"),
            F.sum("_t").alias("shapes"),
        )
    )
    return {
        "range_report": conform_report(report),
        "shape_type_daily_totals": shape_totals.select(
            F.col("project_id").cast("long").alias("project_id"),
            "reporting_day",
            F.col("shape_name").alias("shape_type"),
            F.nullif("submissions", F.lit(0)).cast("long").alias("submissions"),
            F.nullif("shapes", F.lit(0)).cast("long").alias("shapes"),
        ),
        "project_day_summary": by_day.select(
            F.col("project_id").cast("long").alias("project_id"),
            "reporting_day",
            F.col("ordinal").cast("int").alias("ordinal"),
            F.col("submissions").cast("long").alias("submissions"),
            F.col("tasks").cast("long").alias("tasks"),
            F.coalesce(F.col("shapes"), F.lit(0)).cast("long").alias("shapes"),
        ),
    }
