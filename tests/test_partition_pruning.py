"""Day-partitioned sources: same rows, and the scans prune partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shapetally.plans import reports
from shapetally.sources.tables import load_sources
from tests import golden

TIME_COLUMNS = {"submission": "timestamp", "answer": "submission_date", "answer_to_shape": "submission_date"}


@pytest.fixture(scope="module")
def partitioned_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("partitioned-sources"))
    for name, frame in golden.golden_tables(spark).views().items():
        writer = frame
        if name in TIME_COLUMNS:
            writer = frame.withColumn("dt", F.to_date(F.col(TIME_COLUMNS[name])))
            writer.write.partitionBy("dt").parquet(f"{folder}/{name}.parquet")
        else:
            writer.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_partitioned_sources_give_the_same_report(spark, partitioned_dir):
    tables = load_sources(spark, partitioned_dir, {name: "dt" for name in TIME_COLUMNS})
    for step, expected in ((1, golden.EXPECTED_STEP1), (2, golden.EXPECTED_STEP2)):
        out = reports.daily_step_report(tables, [1, 2], "2021-11-13", step)
        assert golden.rows(out) == expected
    ranged = reports.range_report(tables, [9], "2021-11-01", "2021-12-01")
    assert golden.rows(ranged) == golden.EXPECTED_RANGE


def test_daily_report_prunes_day_partitions(spark, partitioned_dir):
    tables = load_sources(spark, partitioned_dir, {name: "dt" for name in TIME_COLUMNS})
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        out = reports.daily_step_report(tables, [1, 2], "2021-11-13", 1)
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    # The reporting day 2021-11-13 spans the UTC dates 2021-11-13 and 2021-11-14.
    assert plan.count("PartitionFilters: [isnotnull(dt") == 3
    assert "dt#" in plan and "2021-11-13" in plan and "2021-11-14" in plan
