"""Views of the review step: what waits for it and what it changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapetally.functions.scalar import date_literal, reporting_date
from shapetally.operators.aggregates import by_submission
from shapetally.operators.filters import project_filter, state_filter, step_filter
from shapetally.operators.joins import join_step
from shapetally.plans.reports import STEPS, ReportScope, counted_submissions, shape_rows
from shapetally.session import materialize
from shapetally.sources.tables import SourceTables

_WORK, _REVIEW = STEPS


def review_backlog(
    tables: SourceTables,
    project_ids: Iterable[int] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Tasks that wait for review at the end of each reporting day in ``[start, end)``.

    A task waits while its last submission so far is of step 1.  ``entered`` and
    ``cleared`` are the tasks that joined and left the queue on that day, so a
    day's ``waiting`` is the day before's plus entered minus cleared.  Every
    project of the tasks has a row per day.  A side left open ends at the first
    or last day with a submission that counts.
    """
    scope = scope or ReportScope.of(project_ids)
    ids = scope.project_ids
    tasks = state_filter(project_filter(tables.task, ids), scope.states)
    tasks = tasks.select(F.col("id").alias("task"), F.col("project_id").alias("project"))
    steps = step_filter(project_filter(tables.step, ids), *STEPS)
    taken = join_step(project_filter(tables.submission, ids), steps, keep_ordinal=True)
    # One row per task and day: what its last submission of the day leaves behind.
    days = taken.groupBy("task_id", reporting_date("timestamp", scope.offset_minutes).alias("day")).agg(
        (F.max_by("ordinal", F.struct("timestamp", "id")) == _WORK).alias("waits")
    )
    days = days.join(tasks, F.col("task_id") == F.col("task"))
    before = F.coalesce(F.lag("waits").over(Window.partitionBy("task_id").orderBy("day")), F.lit(False))
    moves = materialize(days.withColumn("before", before).groupBy("project", "day").agg(
        F.count_if(F.col("waits") & ~F.col("before")).alias("entered"), F.count_if(~F.col("waits") & F.col("before")).alias("cleared")
    ))
    ends = moves.agg(F.min("day"), F.max("day")).first()
    first = F.lit(ends[0]).cast("date") if start is None else date_literal(start)
    last = F.lit(ends[1]).cast("date") if end is None else F.date_sub(date_literal(end), 1)
    calendar = F.when(first <= last, F.sequence(first, last))
    grid = project_filter(tables.task, ids).select(F.col("project_id").alias("project")).distinct().withColumn("day", F.explode(calendar))
    earlier = moves.where(F.col("day") < first).groupBy("project").agg(F.sum(F.col("entered") - F.col("cleared")).alias("at_start"))
    so_far = Window.partitionBy("project").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(moves, ["project", "day"], "left").join(earlier, "project", "left").fillna(0, ["entered", "cleared", "at_start"])
    return filled.select(
        F.col("project").alias("project_id"), F.col("day").alias("reporting_day"),
        (F.col("at_start") + F.sum(F.col("entered") - F.col("cleared")).over(so_far)).alias("waiting"), "entered", "cleared",
    )


def reviewed_submissions(submissions: DataFrame) -> DataFrame:
    """Each review (``review_id``) with the work it looked at, as the struct ``work``.

    That is the task's latest step 1 submission not after the review.  It is
    looked up within the review's day, or else taken from the last earlier day
    with one, so no window holds more than a day of a task.
    """
    work = F.when(F.col("ordinal") == _WORK, F.struct("timestamp", "submission_id", "project_id", "reporting_day"))
    rows = submissions.where(F.col("task_id").isNotNull()).select("task_id", "reporting_day", "timestamp", "submission_id", "ordinal", work.alias("work"))
    latest = rows.groupBy("task_id", "reporting_day").agg(F.max("work").alias("last"))
    days = Window.partitionBy("task_id").orderBy("reporting_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("task_id", "reporting_day", F.max("last").over(days).alias("carried"))
    so_far = Window.partitionBy("task_id", "reporting_day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("seen", F.max("work").over(so_far)).where(F.col("ordinal") == _REVIEW)
    return found.join(carried, ["task_id", "reporting_day"]).select(
        F.col("submission_id").alias("review_id"), F.coalesce("seen", "carried").alias("work")
    )


def review_credit(tables: SourceTables, project_ids: Iterable[int] | None = None, scope: ReportScope | None = None) -> DataFrame:
    """Shapes each review added to and removed from the submission it reviewed.

    Submissions and shapes count as in the step reports.  The project and day
    are those of the reviewed submission.  Where a shape key of either
    submission has two different counts, both numbers are NULL; a review of
    nothing has only its id.
    """
    scope = scope or ReportScope.of(project_ids)
    everything = [(None, None)]
    submissions = counted_submissions(tables, scope, everything, ordinals=STEPS, with_ordinal=True)
    reviews = reviewed_submissions(submissions)
    count = F.coalesce("count", F.lit(0))
    totals = (
        by_submission(shape_rows(tables, scope, submissions, everything))
        .groupBy("submission_id", "answer_id", "shape_name").agg(F.min(count).alias("count"), F.max(count).alias("most"))
        .groupBy("submission_id", "shape_name").agg(F.sum("count").alias("total"), F.bool_or(F.col("count") != F.col("most")).alias("unclear"))
    )
    pairs = reviews.where("work is not null").select("review_id", F.explode(F.array(
        F.struct(F.col("review_id").alias("submission_id"), F.lit(1).alias("sign")),
        F.struct(F.col("work.submission_id").alias("submission_id"), F.lit(-1).alias("sign")),
    )).alias("side")).select("review_id", "side.*")
    changes = (
        pairs.join(totals, "submission_id")
        .groupBy("review_id", "shape_name").agg(F.sum(F.col("sign") * F.col("total")).alias("change"), F.bool_or("unclear").alias("unclear"))
        .groupBy("review_id").agg(
            F.sum(F.greatest("change", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed"),
            F.bool_or("unclear").alias("unclear"),
        )
    )
    return reviews.join(changes, "review_id", "left").select(
        "review_id", F.col("work.submission_id").alias("reviewed_id"), "work.project_id", "work.reporting_day",
        F.when(~F.col("unclear"), F.col("added")).alias("shapes_added"), F.when(~F.col("unclear"), F.col("removed")).alias("shapes_removed"),
    )
