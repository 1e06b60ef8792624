"""Parallel pulls from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shapetally.sources.tables import declared_column


def partition_predicates(
    column: str, lower: int, upper: int, num_partitions: int
) -> list[str]:
    """WHERE clauses splitting an integer column into disjoint, covering slices.

    The first slice also takes values below ``lower`` and NULLs, the last one
    values from ``upper`` on, so every row is read exactly once whatever the
    bounds are.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if upper <= lower or num_partitions == 1:
        return ["1=1"]
    width = (upper - lower) / num_partitions
    cuts = sorted({lower + int(width * i) for i in range(1, num_partitions)})
    predicates = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        predicates.append(f"{column} >= {lo} AND {column} < {hi}")
    predicates.append(f"{column} >= {cuts[-1]}")
    return predicates


def jdbc_source(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
    partitioning: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Read a relation (table name or ``(SELECT ...) alias``) over JDBC.

    ``partitioning`` is ``(column, lower, upper, num_partitions)``; the read is
    split into disjoint range predicates on that integer column so the
    executors pull in parallel.  With a declared ``schema`` the result is
    projected and cast to it, and zoned source timestamps become UTC
    wall-clock values.
    """
    props = dict(properties or {})
    if schema is not None:
        props.setdefault("preferTimestampNTZ", "true")
    if partitioning is None:
        frame = spark.read.jdbc(url, table_or_query, properties=props)
    else:
        column, lower, upper, num_partitions = partitioning
        frame = spark.read.jdbc(
            url,
            table_or_query,
            predicates=partition_predicates(column, lower, upper, num_partitions),
            properties=props,
        )
    if schema is None:
        return frame
    by_lower = {name.lower(): name for name in frame.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"relation {table_or_query} lacks columns {missing}")
    return frame.select(*[declared_column(frame, by_lower[f.name.lower()], f) for f in schema.fields])
