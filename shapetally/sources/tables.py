"""Typed scans of the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from shapetally import schemas
from shapetally.functions.scalar import utc_wall_clock

def table_path(source_dir: str, name: str) -> str:
    """Where a table lives in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read one relation under its declared schema.

    The declared schema becomes the Parquet read schema, so only the declared
    columns are read, filters on them are pushed into the scan, and a column
    of an incompatible type fails the read instead of flowing on silently.  A
    declared column the files do not have would read as NULLs, so it fails
    here instead (only file footers are consulted).
    """
    present = set(spark.read.parquet(location).schema.fieldNames())
    missing = [name for name in schema.fieldNames() if name not in present]
    if missing:
        raise ValueError(f"{location} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(location)


@dataclass(frozen=True)
class SourceTables:
    """The relations the report jobs read, each under its declared schema.

    ``day_partitions`` names, per table, a DATE partition column holding the
    UTC date of the table's time column (``timestamp`` or
    ``submission_date``).  Time windows then also bound that column, so the
    scan skips whole partitions instead of opening every file.
    """

    submission: DataFrame
    task: DataFrame
    step: DataFrame
    answer: DataFrame
    answer_to_shape: DataFrame
    day_partitions: Mapping[str, str] = field(default_factory=dict)

    def views(self) -> dict[str, DataFrame]:
        return {
            "submission": self.submission,
            "task": self.task,
            "step": self.step,
            "answer": self.answer,
            "answer_to_shape": self.answer_to_shape,
        }


def load_sources(
    spark: SparkSession, source_dir: str, day_partitions: Mapping[str, str] | None = None
) -> SourceTables:
    """Scan the five source relations of a folder of Parquet tables.

    ``day_partitions`` maps a table to its DATE partition column (see
    ``SourceTables``); that column is read alongside the declared ones.
    """
    parts = dict(day_partitions or {})
    frames = {}
    for name, schema in schemas.SOURCE_SCHEMAS.items():
        if name in parts:
            schema = T.StructType(schema.fields + [T.StructField(parts[name], T.DateType())])
        frames[name] = table_scan(spark, table_path(source_dir, name), schema)
    return SourceTables(**frames, day_partitions=parts)


def declared_column(frame: DataFrame, name: str, declared: T.StructField) -> Column:
    """Column ``name`` under its declared name and type; zoned times become UTC wall-clock times."""
    column = frame[name]
    if isinstance(declared.dataType, T.TimestampNTZType) and isinstance(frame.schema[name].dataType, T.TimestampType):
        column = utc_wall_clock(column)
    return column.cast(declared.dataType).alias(declared.name)


def catalog_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """A catalog table (or view) projected and cast to its declared schema.

    Only the declared columns are selected, so the scan reads just those and
    filters on them still reach the table's source.  A missing column fails
    here, before any job starts.
    """
    frame = spark.table(name)
    missing = [f.name for f in schema.fields if f.name not in frame.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return frame.select(*[declared_column(frame, f.name, f) for f in schema.fields])


def catalog_sources(spark: SparkSession, database: str | None = None) -> SourceTables:
    """The five source relations from the session catalog (tables or views)."""
    prefix = f"{database}." if database else ""
    frames = {
        name: catalog_table(spark, f"{prefix}{name}", schema)
        for name, schema in schemas.SOURCE_SCHEMAS.items()
    }
    return SourceTables(**frames)


def load_control(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan a control table (``pull_request`` or ``backfill_range``)."""
    return table_scan(spark, table_path(source_dir, name), schemas.CONTROL_SCHEMAS[name])


# Longer than any history; by default Spark skips files a week older than the newest.
_ANY_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession, source_dir: str, name: str, schema: T.StructType
) -> DataFrame:
    """Read a table as a stream of its files, under its declared schema.

    A table stored as a folder streams that folder; a table stored as a single
    file streams its parent folder restricted to that file name.  Files count
    however old they are, so one that arrives late is still read.
    """
    location = table_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFileAge", _ANY_FILE_AGE)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
