"""Sorts and limits of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_ORDER_KEYS = ["project_id", "submission_date", "task_id", "shape_type"]


def report_order(count_col: str = "last_submission_count") -> list:
    """Largest submission count first (NULL first), then the key ascending.

    The key columns break every tie, so the order is total; strings compare
    by code point.
    """
    return [F.col(count_col).desc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in REPORT_ORDER_KEYS
    ]


def order_report(df: DataFrame, count_col: str = "last_submission_count") -> DataFrame:
    """Sort a report by submission count, descending, under a total order."""
    return df.orderBy(*report_order(count_col))


def top_rows(
    df: DataFrame, n: int = 5000, count_col: str = "last_submission_count"
) -> DataFrame:
    """The first ``n`` rows of the report order with their 1-based rank.

    ``orderBy(...).limit(n)`` plans as a top-k per partition followed by one
    merge of at most ``n`` rows per partition, never a global sort.
    """
    top = df.orderBy(*report_order(count_col)).limit(int(n))
    # The window sees at most n rows, already reduced by the top-k.
    rank = F.row_number().over(Window.orderBy(*report_order(count_col)))
    return top.select(rank.cast("int").alias("rank"), *df.columns)
