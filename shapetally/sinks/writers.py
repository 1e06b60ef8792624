"""Report table writers.

A report table is a folder of Parquet files.  Every writer goes through one
path: the frame is conformed to the declared schema, materialised once with a
reliable ``checkpoint()`` (so the emptiness test, the row count and the write
do not recompute the report, and a lost executor is recomputed from stored
data rather than from the sources), and then written with Spark's own save
modes.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapetally.session import folder_names, materialize, path_exists

WRITE_MODES = ("append", "overwrite")


@dataclass(frozen=True)
class LoadResult:
    """What a load did: rows written and whether it was skipped as empty."""

    rows: int
    skipped: bool
    data: DataFrame | None = None


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name and cast them to the declared types.

    Missing or extra columns are an error: a schema-less append would accept
    them silently.  Casts run under ANSI rules, so a value that does not fit
    fails the job.
    """
    have = set(df.columns)
    want = [f.name for f in schema.fields]
    missing = [c for c in want if c not in have]
    extra = [c for c in df.columns if c not in set(want)]
    if missing or extra:
        raise ValueError(f"frame does not match the declared schema: missing {missing}, extra {extra}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _check_target_schema(spark: SparkSession, target: str, schema: T.StructType) -> None:
    if not path_exists(spark, target):
        return
    stored = spark.read.parquet(target).schema
    stored_types = {f.name: f.dataType for f in stored.fields}
    declared_types = {f.name: f.dataType for f in schema.fields}
    if stored_types != declared_types:
        raise ValueError(
            f"stored table {target} has schema {stored.simpleString()}, "
            f"declared {schema.simpleString()}"
        )


def _by_partition(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Without it every writing task emits one file per partition value it holds
    (tasks x days small files).  ``rebalance`` lets adaptive execution split a
    partition value that is too large across several tasks.
    """
    return df.hint("rebalance", *columns)


def read_table(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read a report table under its declared schema; empty if it does not exist."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def stored_days(
    spark: SparkSession, target: str, days: DataFrame, day_col: str = "submission_date"
) -> list[dt.date]:
    """Which of ``days`` (column ``day``) a day-partitioned table has a folder for.

    The table is listed once, so the list is bounded by its stored days however
    long the calendar is.
    """
    found = [re.fullmatch(rf"{day_col}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})", name) for name in folder_names(spark, target)]
    present = [dt.date.fromisoformat(m[1]) for m in found if m]
    return [row["day"] for row in days.where(F.col("day").isin(present)).select("day").distinct().collect()]


def guarded_load(
    df: DataFrame,
    target: str,
    mode: str | None,
    schema: T.StructType | None = None,
    partition_by: Iterable[str] = (),
) -> LoadResult:
    """Write unless the frame is empty; a missing mode is an error.

    An empty frame writes nothing, even when overwriting, so a report that
    found no rows never wipes a stored table.
    """
    if not mode:
        raise ValueError("name the write mode explicitly")
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    conformed = enforce_schema(df, schema) if schema is not None else df
    if schema is not None:
        _check_target_schema(spark, target, schema)
    stored = materialize(conformed)
    rows = stored.count()
    if rows == 0:
        return LoadResult(rows=0, skipped=True, data=stored)
    if partition_by:
        _by_partition(stored, list(partition_by)).write.mode(mode).partitionBy(*partition_by).parquet(target)
    else:
        stored.write.mode(mode).parquet(target)
    return LoadResult(rows=rows, skipped=False, data=stored)


def append_load(
    df: DataFrame,
    target: str,
    schema: T.StructType | None = None,
    partition_by: Iterable[str] = (),
) -> LoadResult:
    """Add rows to a table; repeats are kept."""
    return guarded_load(df, target, "append", schema, partition_by)


def overwrite_load(df: DataFrame, target: str, schema: T.StructType | None = None) -> LoadResult:
    """Replace the whole table, unless the frame is empty."""
    return guarded_load(df, target, "overwrite", schema)


def schema_load(
    df: DataFrame, target: str, mode: str, schema: T.StructType | None = None
) -> LoadResult:
    """Load under a declared schema, or the frame's own when none is given."""
    return guarded_load(df, target, mode, schema if schema is not None else df.schema)


def reset_table(spark: SparkSession, target: str, schema: T.StructType) -> None:
    """Make the table exist, empty, with the declared schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(target)


def replace_days(
    df: DataFrame,
    target: str,
    days: DataFrame,
    schema: T.StructType,
    day_col: str = "submission_date",
    stored_input: bool = False,
) -> LoadResult:
    """Replace the requested days of a day-partitioned table, and only those.

    Days with new rows are rewritten by a dynamic partition overwrite; a
    requested day that now has no rows is overwritten with an empty file set,
    so no stale rows survive.  Days not requested are untouched and a rerun
    leaves the same stored rows.  ``stored_input=True`` skips the checkpoint
    for a frame that is already stored data.
    """
    spark = df.sparkSession
    # Merged, never broadcast: a calendar may name every day there is.
    requested = days.select(F.col("day").alias(day_col)).distinct().hint("merge")
    # Only rows of requested days are written, so no other day is touched.
    conformed = enforce_schema(df, schema).join(requested, day_col, "left_semi")
    _check_target_schema(spark, target, schema)
    stored = conformed if stored_input else materialize(conformed)
    rows = stored.count()
    if rows:
        (
            _by_partition(stored, [day_col])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col)
            .parquet(target)
        )
    filled = {row[day_col] for row in stored.select(day_col).distinct().collect()}
    stale = [f"{target}/{day_col}={day.isoformat()}" for day in stored_days(spark, target, days, day_col) if day not in filled]
    if stale:
        blank = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != day_col]))
        # Each stale day is one small, independent write; run them side by side.
        with ThreadPoolExecutor(max_workers=min(8, len(stale))) as pool:
            list(pool.map(lambda folder: blank.write.mode("overwrite").parquet(folder), stale))
    return LoadResult(rows=rows, skipped=rows == 0, data=stored)


def insert_json_rows(
    json_rows: DataFrame,
    target: str,
    schema: T.StructType,
    text_col: str = "value",
    skip_invalid: bool = False,
) -> tuple[DataFrame, LoadResult]:
    """Insert JSON records into a table under its schema; return the failures.

    Every field is parsed as text first so that unknown keys, malformed JSON
    and values that do not fit the declared type are reported per record
    (``error``) instead of being dropped or nulled silently.  By default one
    bad record rejects the whole batch; ``skip_invalid`` loads the good ones.
    """
    spark = json_rows.sparkSession
    fields = [f.name for f in schema.fields]
    raw = F.from_json(F.col(text_col), T.MapType(T.StringType(), T.StringType()))
    parsed = json_rows.select(F.col(text_col).alias("record"), raw.alias("_m"))
    unknown = F.array_except(F.map_keys("_m"), F.array(*[F.lit(n) for n in fields]))
    typed = {
        f.name: F.try_element_at(F.col("_m"), F.lit(f.name)).try_cast(f.dataType)
        if not isinstance(f.dataType, T.StringType)
        else F.try_element_at(F.col("_m"), F.lit(f.name))
        for f in schema.fields
    }
    bad_fields = F.filter(
        F.array(
            *[
                F.when(
                    F.try_element_at(F.col("_m"), F.lit(f.name)).isNotNull() & typed[f.name].isNull(),
                    F.lit(f.name),
                )
                for f in schema.fields
            ]
        ),
        lambda x: x.isNotNull(),
    )
    error = (
        F.when(F.col("_m").isNull(), F.lit("malformed record"))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown fields: "), F.array_join(unknown, ",")))
        .when(F.size(bad_fields) > 0, F.concat(F.lit("invalid values: "), F.array_join(bad_fields, ",")))
    )
    checked = materialize(
        parsed.select("record", error.alias("error"), *[typed[n].alias(n) for n in fields])
    )
    errors = checked.where(F.col("error").isNotNull()).select("record", "error")
    if not skip_invalid and not errors.isEmpty():
        return errors, LoadResult(rows=0, skipped=True)
    good = checked.where(F.col("error").isNull()).select(*fields)
    if not path_exists(spark, target):
        raise ValueError(f"table {target} does not exist")
    return errors, append_load(good, target, schema)
