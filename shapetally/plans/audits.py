"""Data-quality audits of the source tables.

Each audit explains rows the reports lose or cannot count: answers and shape
rows whose time misses their parent's, references to missing rows, shape keys
with conflicting counts, exact repeats and cross-project submissions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapetally import schemas
from shapetally.functions.scalar import micros_between, reporting_date
from shapetally.operators.filters import in_projects, project_filter, reporting_windows
from shapetally.plans.reports import STEPS, ReportScope
from shapetally.session import path_exists
from shapetally.sources.tables import SourceTables, table_path


def answer_timestamp_mismatch_audit(tables: SourceTables) -> DataFrame:
    """Answers of an existing submission whose time is NULL or differs from it.

    The join's output is filtered before repeated answer rows are folded, so
    only the few mismatching rows are deduplicated.
    """
    subs = tables.submission.select(
        F.col("id").alias("_sub_id"), F.col("timestamp").alias("submission_time")
    )
    answers = tables.answer.select(
        "answer_id", "submission_id", F.col("submission_date").alias("answer_time")
    )
    joined = answers.join(subs, F.col("submission_id") == F.col("_sub_id"), "inner")
    lost = joined.where(~F.col("answer_time").eqNullSafe(F.col("submission_time")))
    return lost.select(
        "answer_id",
        "submission_id",
        "answer_time",
        "submission_time",
        micros_between("answer_time", "submission_time").alias("difference_us"),
    ).dropDuplicates(["answer_id"])


def shape_timestamp_mismatch_audit(tables: SourceTables) -> DataFrame:
    """Shape rows of a known answer whose time is NULL or differs from the answer's."""
    answers = tables.answer.select(
        F.col("answer_id").alias("_answer_id"), F.col("submission_date").alias("answer_time")
    )
    shapes = tables.answer_to_shape.select(
        "answer_id", "shape_name", F.col("submission_date").alias("shape_time")
    )
    joined = shapes.join(answers, F.col("answer_id") == F.col("_answer_id"), "inner")
    lost = joined.where(
        F.col("shape_time").isNull()
        | ~F.col("shape_time").eqNullSafe(F.col("answer_time"))
    )
    return lost.select(
        "answer_id",
        "shape_name",
        "shape_time",
        "answer_time",
        micros_between("shape_time", "answer_time").alias("difference_us"),
    ).distinct()


def _orphans(name: str, referring: DataFrame, ref_col: str, target: DataFrame, key: str) -> DataFrame:
    """Rows and distinct values of ``ref_col`` that match no ``key`` of ``target``.

    References are counted per value first (combined map-side), so a value
    carried by a large share of all rows crosses the shuffle as one row per
    partition; the join then pairs distinct values with distinct keys.
    """
    refs = (
        referring.where(F.col(ref_col).isNotNull())
        .groupBy(F.col(ref_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    keys = (
        target.where(F.col(key).isNotNull())
        .select(F.col(key).alias("_k"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    flagged = refs.join(keys, F.col("_v") == F.col("_k"), "left")
    missing = F.col("_hit").isNull()
    return flagged.agg(
        F.sum("_n").alias("referencing_rows"),
        F.sum(F.when(missing, F.col("_n"))).alias("orphan_rows"),
        F.count(F.when(missing, F.lit(1))).alias("orphan_values"),
    ).select(
        F.lit(name).alias("reference"),
        F.coalesce(F.col("referencing_rows"), F.lit(0)).alias("referencing_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).alias("orphan_rows"),
        "orphan_values",
    )


def orphan_reference_audit(tables: SourceTables) -> DataFrame:
    """For each reference between the tables, rows pointing at nothing."""
    parts = [
        _orphans("submission.task_id", tables.submission, "task_id", tables.task, "id"),
        _orphans("submission.step_id", tables.submission, "step_id", tables.step, "id"),
        _orphans("answer.submission_id", tables.answer, "submission_id", tables.submission, "id"),
        _orphans(
            "answer_to_shape.answer_id",
            tables.answer_to_shape,
            "answer_id",
            tables.answer,
            "answer_id",
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "reference",
        F.col("referencing_rows").cast("long").alias("referencing_rows"),
        F.col("orphan_rows").cast("long").alias("orphan_rows"),
        F.col("orphan_values").cast("long").alias("orphan_values"),
    )


def shape_count_conflicts(tables: SourceTables) -> DataFrame:
    """Shape keys carrying two or more different counts (NULL read as 0)."""
    value = F.coalesce(F.col("count"), F.lit(0))
    keys = ["answer_id", "submission_date", "shape_name"]
    # Hash by answer once: both the distinct (key, value) pairs and the
    # per-key counts are then computed without another shuffle.
    pairs = (
        tables.answer_to_shape.select(*keys, value.alias("_v"))
        .repartition(F.col("answer_id"))
        .distinct()
    )
    return (
        pairs.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("distinct_counts"),
            F.min("_v").alias("min_count"),
            F.max("_v").alias("max_count"),
        )
        .where(F.col("distinct_counts") >= 2)
        .select(
            *keys,
            F.col("distinct_counts").cast("long").alias("distinct_counts"),
            F.col("min_count").cast("long").alias("min_count"),
            F.col("max_count").cast("long").alias("max_count"),
        )
    )


def repeated_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct rows and exact repeats.

    One aggregation per table groups on every column (NULLs equal), counting
    copies map-side, then a global sum and count.
    """
    parts = []
    for name, frame in tables.items():
        copies = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            copies.agg(
                F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn(
        "repeated_rows", (F.col("total_rows") - F.col("distinct_rows")).cast("long")
    )


def _differs(left: str, right: str) -> F.Column:
    """True only when both sides are known and unequal."""
    return F.coalesce(F.col(left) != F.col(right), F.lit(False))


def project_mismatch_audit(tables: SourceTables) -> DataFrame:
    """Submissions whose project differs from their task's or their step's."""
    tasks = tables.task.select(
        F.col("id").alias("_task_id"), F.col("project_id").alias("task_project_id")
    )
    steps = tables.step.select(
        F.col("id").alias("_step_id"), F.col("project_id").alias("step_project_id")
    )
    subs = tables.submission.select(
        F.col("id").alias("submission_id"), "project_id", "task_id", "step_id"
    )
    joined = subs.join(tasks, F.col("task_id") == F.col("_task_id"), "left").join(
        steps, F.col("step_id") == F.col("_step_id"), "left"
    )
    return joined.where(
        _differs("project_id", "task_project_id") | _differs("project_id", "step_project_id")
    ).select(
        "submission_id", "project_id", "task_project_id", "step_project_id"
    )


def shared_task_reference_audit(tables: SourceTables) -> DataFrame:
    """Task references carried by submissions of more than one task.

    The reports group by the reference, so such tasks are merged into one
    report row.  Submissions are folded per (reference, task) first, map-side,
    so a reference holding a large share of all submissions crosses the
    shuffle as one row per partition.
    """
    per_task = (
        tables.submission.where(F.col("task_string_id").isNotNull() & F.col("task_id").isNotNull())
        .groupBy("task_string_id", "task_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("timestamp").alias("_first"),
            F.max("timestamp").alias("_last"),
        )
    )
    return (
        per_task.groupBy("task_string_id")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.sum("_n").alias("submissions"),
            F.min("_first").alias("first_time"),
            F.max("_last").alias("last_time"),
        )
        .where(F.col("tasks") > 1)
        .select(
            "task_string_id",
            F.col("tasks").cast("long").alias("tasks"),
            F.col("submissions").cast("long").alias("submissions"),
            "first_time",
            "last_time",
        )
    )


def report_reconciliation(
    tables: SourceTables,
    project_ids: Iterable[int] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    scope: ReportScope | None = None,
) -> DataFrame:
    """Where every submission of reporting days ``[start, end)`` went.

    Each submission of a project in scope gets the first outcome that applies,
    so the counts add up to all of them: a reason why no report counts it, a
    reason why only the range report does, or the step report it is in.
    """
    scope = scope or ReportScope.of(project_ids)
    ids = scope.project_ids
    taken = reporting_windows(
        project_filter(tables.submission, ids), "timestamp", [(start, end)],
        scope.offset_minutes, tables.day_partitions.get("submission"),
    )
    # Counted before the joins, so a task with very many submissions is a few rows.
    counted = taken.groupBy(
        "project_id", reporting_date("timestamp", scope.offset_minutes).alias("reporting_day"), "task_id", "round", "step_id"
    ).agg(F.count(F.lit(1)).alias("rows"))
    tasks = tables.task.select(
        F.col("id").alias("_task"), F.col("project_id").alias("_task_project"), F.col("round").alias("_task_round"), "state"
    )
    steps = tables.step.select(F.col("id").alias("_step"), F.col("project_id").alias("_step_project"), "ordinal")
    met = counted.join(tasks, F.col("task_id") == F.col("_task"), "left").join(steps, F.col("step_id") == F.col("_step"), "left")

    def fails(condition: F.Column) -> F.Column:
        return ~F.coalesce(condition, F.lit(False))

    first, second = STEPS
    outcome = (
        F.when(F.col("_task").isNull(), "no_task")
        .when(fails(in_projects("_task_project", ids)), "task_out_of_scope")
        .when(fails(F.col("state").isin(list(scope.states))), "state_not_counted")
        .when(fails(F.col("round") == F.col("_task_round")), "other_round")
        .when(F.col("_step").isNull(), "no_step")
        .when(fails(in_projects("_step_project", ids)), "step_out_of_scope")
        .when(fails(F.col("ordinal").isin(list(STEPS))), "other_step")
        .when(F.col("ordinal") == first, f"step_{first}")
        .otherwise(f"step_{second}")
    )
    return met.groupBy("project_id", "reporting_day", outcome.alias("outcome")).agg(F.sum("rows").alias("submissions"))


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared (table, column) against what each table holds: ok, missing, mismatch.

    Only file footers are read; no data is scanned.  A table that does not
    exist reports each declared column as missing.
    """
    rows = []
    for table, declared in schemas.SOURCE_SCHEMAS.items():
        location = table_path(source_dir, table)
        # A table that is not there at all has every declared column missing.
        fields = spark.read.parquet(location).schema.fields if path_exists(spark, location) else []
        found = {f.name: f.dataType.simpleString().upper() for f in fields}
        for field in declared.fields:
            want = field.dataType.simpleString().upper()
            have = found.get(field.name)
            status = "missing" if have is None else ("ok" if have == want else "mismatch")
            rows.append((table, field.name, want, have, status))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("declared_type", T.StringType()),
            T.StructField("found_type", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
