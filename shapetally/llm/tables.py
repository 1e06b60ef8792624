"""Reading corpus tables and storing intermediate results for these operations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shapetally.session import new_run_dir


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    The stored rows are computed once and survive lost executors.  Parquet
    keeps them compressed and lets later steps read only the columns they use.
    """
    spark = df.sparkSession
    location = new_run_dir(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def partitions_for(rows: int, per_partition: int) -> int:
    """How many partitions hold ``rows`` at ``per_partition`` rows each."""
    return max(1, -(-int(rows) // int(per_partition)))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time, so that what a task derives from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
