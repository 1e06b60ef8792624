"""Fixed-point totals for fractional shape measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapetally.functions.scalar import fixed_point

SCALE = 6


def eighths(count: Column | str = "count") -> Column:
    """A stand-in fractional measure: the shape count divided by 8 (NULL as 0)."""
    col = F.col(count) if isinstance(count, str) else count
    return F.coalesce(col.cast("double") / F.lit(8.0), F.lit(0.0))


def fixed_point_shape_total(shapes: DataFrame, measure: Column | None = None) -> DataFrame:
    """Per answer: the measure summed once per (time, shape, value) at 6 decimals.

    Each distinct triple contributes ``floor(v * 10^6)`` units; the integer
    sum is divided back once, so repeated rows count once and summation order
    cannot change the result.
    """
    v = measure if measure is not None else eighths("count")
    # Hashed by answer once, the distinct triples and the per-answer sum need
    # no second shuffle.
    triples = (
        shapes.select("answer_id", "submission_date", "shape_name", v.alias("_v"))
        .repartition(F.col("answer_id"))
        .distinct()
    )
    return triples.groupBy("answer_id").agg(
        (F.sum(fixed_point("_v", SCALE)) / F.lit(float(10**SCALE))).alias("shape_total")
    ).select(F.col("answer_id").cast("long").alias("answer_id"), F.col("shape_total").cast("double"))
