"""Fixed-point totals on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shapetally import schemas
from shapetally.plans.measures import fixed_point_shape_total

NOON = dt.datetime(2021, 11, 13, 12)


def test_each_distinct_value_of_a_key_counts_once(spark):
    rows = [
        (1, NOON, "box", 3), (1, NOON, "box", 3),  # 3/8, once
        (1, NOON, "box", 4),  # the same key with another value: 4/8 more
        (1, None, "box", 3), (1, NOON, None, 3),  # NULL is a key of its own: 3/8 each
        (2, NOON, "box", None),
        (None, NOON, "box", 8),
    ]
    got = fixed_point_shape_total(spark.createDataFrame(rows, schemas.ANSWER_TO_SHAPE))
    assert {tuple(r) for r in got.collect()} == {(1, 1.625), (2, 0.0), (None, 1.0)}


def test_values_are_cut_at_six_decimals_before_the_sum(spark):
    rows = [(1, NOON, "a", 1), (1, NOON, "b", 2), (2, NOON, "a", -1)]
    thirds = F.col("count") / F.lit(3.0)
    got = fixed_point_shape_total(spark.createDataFrame(rows, schemas.ANSWER_TO_SHAPE), thirds)
    # 333333 + 666666 millionths; a negative value is rounded down
    assert {tuple(r) for r in got.collect()} == {(1, 0.999999), (2, -0.333334)}
