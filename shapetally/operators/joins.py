"""The equi-joins of the reports.

No join here carries a broadcast hint: adaptive execution measures each side
at run time and broadcasts only what proves small, falling back to a sort-merge
join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_step(submissions: DataFrame, steps: DataFrame, keep_ordinal: bool = False) -> DataFrame:
    """Keep submissions whose step is among ``steps``; optionally add its ordinal."""
    right = steps.select(F.col("id").alias("_step_id"), F.col("ordinal").alias("ordinal"))
    cond = F.col("step_id") == F.col("_step_id")
    if keep_ordinal:
        return submissions.join(right, cond, "inner").drop("_step_id")
    return submissions.join(right, cond, "left_semi")


def join_task(submissions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Keep submissions whose task is among ``tasks`` (semi join on task id)."""
    right = tasks.select(F.col("id").alias("_task_id"))
    return submissions.join(right, F.col("task_id") == F.col("_task_id"), "left_semi")


def join_answers(submissions: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join answers on submission id and the exact submission time.

    ``answers`` must already be cut to scope: filters on it belong on this
    side of the join so that a submission without answers keeps its row.
    """
    right = answers.select(
        F.col("submission_id").alias("_a_submission_id"),
        F.col("submission_date").alias("_a_time"),
        F.col("answer_id"),
    )
    cond = (F.col("submission_id") == F.col("_a_submission_id")) & (
        F.col("timestamp") == F.col("_a_time")
    )
    return submissions.join(right, cond, "left").drop("_a_submission_id", "_a_time")


def join_shapes(df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Left join shape rows on answer id and the submission's exact time.

    Rows without an answer keep their row with a NULL shape.  The time is
    part of the join key, so those rows still hash across partitions by their
    timestamp rather than meeting in the partition of one NULL key.
    """
    right = shapes.select(
        F.col("answer_id").alias("_s_answer_id"),
        F.col("submission_date").alias("_s_time"),
        F.col("shape_name"),
        F.col("count"),
    )
    cond = (F.col("answer_id") == F.col("_s_answer_id")) & (
        F.col("timestamp") == F.col("_s_time")
    )
    return df.join(right, cond, "left").drop("_s_answer_id", "_s_time")
