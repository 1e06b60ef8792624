"""A task that receives a third of all submissions is split, not funnelled.

The current-round semi join hashes submissions by (task, round).  Adaptive
execution measures the shuffle and splits the hot partition across several
tasks; thresholds are lowered here to match the small generated input.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shapetally import schemas
from shapetally.operators.aggregates import by_submission
from shapetally.operators.filters import current_round

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_hot_task_is_split(spark, skew_conf):
    # Made-up submissions and tasks, generated for the test.
    n = 60_000
    base = dt.datetime(2024, 1, 1)
    subs = (
        spark.range(n, numPartitions=16)
        .select(
            F.col("id"),
            F.lit(1).cast("long").alias("project_id"),
            # A third of all submissions belong to task 0, in its current round.
            F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000).cast("long").alias("task_id"),
            F.lit("T").alias("task_string_id"),
            F.lit(1).cast("long").alias("step_id"),
            F.lit(1).alias("round"),
            F.lit(base).cast("timestamp_ntz").alias("timestamp"),
        )
        .to(schemas.SUBMISSION)
    )
    tasks = spark.range(5000, numPartitions=4).select(
        F.col("id"), F.lit(1).cast("long").alias("project_id"), F.lit(1).alias("round"), F.lit("completed").alias("state")
    )
    kept = current_round(subs, tasks)
    qe = kept._jdf.queryExecution()
    assert qe.toRdd().count() == n
    plan = qe.executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan


def test_submission_partitions_are_not_merged(spark):
    rows = spark.range(4000).select(F.col("id").alias("submission_id"))
    parts = by_submission(rows).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in parts) == 4000 and max(r["count"] for r in parts) < 1000
