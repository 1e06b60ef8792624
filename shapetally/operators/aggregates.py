"""Aggregations that stay exact when joins repeat rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapetally.functions.scalar import zero_to_null


def keyed_values(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    value: Column | str,
    name: str = "value",
) -> DataFrame:
    """One value per (group, key), however often the joins repeated the row.

    NULL reads as 0.  Two different values for one key make the total
    undefined, so the job fails instead of guessing.  The aggregate is partial
    (min and max), so repeats are folded on the map side before any shuffle.
    """
    v = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0))
    lo, hi = "_lo", "_hi"
    agg = df.groupBy(*group_cols, *key_cols).agg(F.min(v).alias(lo), F.max(v).alias(hi))
    checked = F.when(
        F.col(lo) != F.col(hi),
        F.raise_error(
            F.concat(
                F.lit("conflicting values for one key: "),
                F.to_json(F.struct(*[F.col(c) for c in key_cols])),
            )
        ),
    ).otherwise(F.col(lo))
    return agg.select(*group_cols, *key_cols, checked.cast("long").alias(name))


def fanout_safe_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    value: Column | str,
    name: str = "total",
    zero_as_null: bool = True,
) -> DataFrame:
    """Sum ``value`` once per key within each group; 0 becomes NULL by default.

    Plain ``SUM`` counts repeated rows again and ``SUM(DISTINCT)`` merges
    equal values of different keys; grouping on the key first is exact and
    needs no ``DISTINCT`` aggregate at all.
    """
    per_key = keyed_values(df, group_cols, key_cols, value)
    total = F.sum("value")
    out = per_key.groupBy(*group_cols).agg(total.alias(name))
    if zero_as_null:
        out = out.withColumn(name, zero_to_null(name))
    return out


def by_submission(rows: DataFrame, submission_col: str = "submission_id") -> DataFrame:
    """Hash rows by submission so every per-submission aggregate needs no shuffle.

    Ids are unique per submission, so no partition can hold more than its
    share.  The count is the session's ``spark.sql.shuffle.partitions`` and
    stays so: adaptive execution would merge partitions by their compressed
    size, while each aggregate of a task holds its rows uncompressed.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, F.col(submission_col))


def group_report(
    rows: DataFrame,
    group_cols: Sequence[str],
    submission_col: str = "submission_id",
    answer_col: str = "answer_id",
    value_col: str = "count",
    extra_key_cols: Sequence[str] = ("task_id",),
    zero_as_null: bool = True,
) -> DataFrame:
    """Distinct submissions and their once-per-key shape total per group.

    Three aggregations, none distinct: (group, submission, answer) fixes each
    key's value, (group, submission) folds a submission to one row, and the
    group level counts those rows and sums their totals.  The rows are hashed
    once by submission id, which already clusters both lower levels, so only
    the group level shuffles again -- after a map-side partial aggregation,
    so a hot group (one task holding a large share of all submissions)
    crosses that shuffle as one row per partition.
    """
    key_cols = [*extra_key_cols, submission_col, answer_col]
    per_key = keyed_values(by_submission(rows, submission_col), group_cols, key_cols, value_col)
    per_submission = per_key.groupBy(*group_cols, submission_col).agg(
        F.sum("value").alias("_sub_total")
    )
    out = per_submission.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("submissions"), F.sum("_sub_total").alias("shapes")
    )
    if zero_as_null:
        out = out.withColumn("submissions", zero_to_null("submissions")).withColumn(
            "shapes", zero_to_null("shapes")
        )
    return out


def load_row_count(df: DataFrame) -> int:
    """How many rows a frame holds (one aggregate, no rows to the driver)."""
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])
