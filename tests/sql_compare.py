"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("submission", "task", "step", "answer", "answer_to_shape", "pull_request", "backfill_range", "stored_step_report")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def canonical(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
            )
        return con.execute(sql).fetchall()
    finally:
        con.close()


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    left, right = canonical(spark_rows), canonical(sql_rows)
    only_spark = list((left - right).elements())[:limit]
    only_sql = list((right - left).elements())[:limit]
    return f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
