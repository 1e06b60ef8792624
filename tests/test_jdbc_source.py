"""The JDBC reader's own logic, with Spark's JDBC read replaced by a stand-in.

No database is involved: the stand-in records what would be sent to the
database and returns a frame shaped like a database result (upper-case column
names, wider types), so the projection and casts can be checked.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.readwriter import DataFrameReader

from shapetally import schemas
from shapetally.sources.jdbc import jdbc_source


@pytest.fixture
def fake_jdbc(spark, monkeypatch):
    calls = []

    def read(self, url, table, column=None, lowerBound=None, upperBound=None,
             numPartitions=None, predicates=None, properties=None):
        calls.append({"url": url, "table": table, "predicates": predicates, "properties": properties})
        # Made-up rows standing in for a database result.
        return spark.createDataFrame(
            [(Decimal(1), 7301, 10, "T-1", 88101, 2, "2025-06-14 03:30:00", "extra")],
            "ID decimal(20,0), PROJECT_ID int, TASK_ID long, TASK_STRING_ID string, "
            "STEP_ID long, ROUND long, TIMESTAMP string, NOTE string",
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", read)
    return calls


def test_parallel_read_under_declared_types(spark, fake_jdbc):
    out = jdbc_source(
        spark,
        "jdbc:postgresql://db/annotations",
        "submission",
        {"user": "reader"},
        schema=schemas.SUBMISSION,
        partitioning=("id", 0, 1000, 4),
    )
    assert out.schema == schemas.SUBMISSION
    row = out.first()
    assert row["id"] == 1 and row["timestamp"] == dt.datetime(2025, 6, 14, 3, 30)
    call = fake_jdbc[0]
    assert len(call["predicates"]) == 4
    assert call["properties"]["preferTimestampNTZ"] == "true"
    assert call["properties"]["user"] == "reader"


def test_missing_column_is_an_error(spark, fake_jdbc):
    from pyspark.sql import types as T

    wanted = T.StructType([T.StructField("id", T.LongType()), T.StructField("absent", T.LongType())])
    with pytest.raises(ValueError, match="absent"):
        jdbc_source(spark, "jdbc:x", "submission", schema=wanted)
