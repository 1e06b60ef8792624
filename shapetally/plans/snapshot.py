"""Landing the source relations as tables the reports can read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally import schemas
from shapetally.functions.scalar import reporting_date
from shapetally.sources.tables import declared_column, table_path


def land_sources(sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Store the five relations whole under ``target`` and return their manifest.

    Every column gets its declared type, and times with a zone become UTC
    wall-clock times whatever the session's zone, so a local clock change
    neither repeats nor skips an hour.  Repeated rows stay; other columns are
    left out.  The manifest is read back from the stored tables: per relation
    and reporting day, how many rows there are and their first and last time.
    Rows without a time, and relations that have none, count under a NULL day.
    """
    missing = sorted(schemas.SNAPSHOT_SCHEMAS.keys() - sources.keys())
    if missing:
        raise ValueError(f"relations without a source: {missing}")
    parts = []
    for name, schema in schemas.SNAPSHOT_SCHEMAS.items():
        frame, location = sources[name], table_path(target, name)
        frame.select(*[declared_column(frame, f.name, f) for f in schema.fields]).write.mode("overwrite").parquet(location)
        stored = frame.sparkSession.read.schema(schema).parquet(location)
        time = F.col(schemas.SNAPSHOT_TIMES[name]) if name in schemas.SNAPSHOT_TIMES else F.lit(None).cast("timestamp_ntz")
        parts.append(
            stored.groupBy(F.lit(name).alias("relation"), reporting_date(time).alias("reporting_day")).agg(
                F.count(F.lit(1)).alias("row_count"), F.min(time).alias("first_time"), F.max(time).alias("last_time")
            )
        )
    return reduce(DataFrame.unionByName, parts)
