"""Parameterised Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def parameterized_query(
    spark: SparkSession,
    sql_text: str,
    params: Mapping[str, Any] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run SQL with values bound to ``:name`` markers, or verbatim without any.

    Values are bound by Spark as literals, never spliced into the text, so
    they cannot change the statement.  ``views`` are registered as temporary
    views first, letting the text name DataFrames as tables.
    """
    for name, frame in (views or {}).items():
        frame.createOrReplaceTempView(name)
    if params:
        return spark.sql(sql_text, args=dict(params))
    return spark.sql(sql_text)
