"""The reports against hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shapetally.plans import reports
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.golden_tables(spark)


def test_step1_day(tables):
    out = reports.daily_step_report(tables, [1, 2], "2021-11-13", 1)
    assert golden.rows(out) == golden.EXPECTED_STEP1


def test_shape_total_counts_each_key_once(tables):
    out = reports.daily_step_report(tables, [1, 2], "2021-11-13", 1)
    box = out.where((F.col("task_id") == "A") & (F.col("shape_type") == "box")).first()
    # Plain SUM would give 17 and SUM(DISTINCT) 7.
    assert box["last_submission_shape_count"] == 10


def test_step2_day(tables):
    out = reports.daily_step_report(tables, [1, 2], dt.date(2021, 11, 13), 2)
    assert golden.rows(out) == golden.EXPECTED_STEP2


def test_range(tables):
    out = reports.range_report(tables, [9], "2021-11-01", "2021-12-01")
    assert golden.rows(out) == golden.EXPECTED_RANGE


def test_backfill(spark, tables):
    pairs = spark.createDataFrame(
        [(dt.date(2021, 11, 12), 1), (dt.date(2021, 11, 13), 2), (dt.date(2021, 11, 14), 2)],
        "day date, step int",
    )
    out = reports.backfill_report(tables, [1, 2], pairs)
    assert golden.rows(out) == golden.EXPECTED_BACKFILL


def test_backfill_equals_union_of_days(spark, tables):
    pairs = spark.createDataFrame(
        [(dt.date(2021, 11, 13), 1), (dt.date(2021, 11, 13), 2)], "day date, step int"
    )
    together = golden.rows(reports.backfill_report(tables, [1, 2], pairs).drop("step"))
    apart = golden.rows(reports.daily_step_report(tables, [1, 2], "2021-11-13", 1)) | golden.rows(
        reports.daily_step_report(tables, [1, 2], "2021-11-13", 2)
    )
    assert together == apart


def test_schema(tables):
    out = reports.daily_step_report(tables, [1, 2], "2021-11-13", 1)
    assert out.schema.simpleString() == (
        "struct<project_id:string,submission_date:date,task_id:string,shape_type:string,"
        "last_submission_count:bigint,last_submission_shape_count:bigint>"
    )


def test_conflicting_counts_fail(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    base = golden.golden_tables(spark)
    shapes = base.answer_to_shape.union(
        spark.createDataFrame(
            [(508, golden.ts("2021-11-13 13:00:00"), "box", 4)], base.answer_to_shape.schema
        )
    )
    tables = reports.SourceTables(
        base.submission, base.task, base.step, base.answer, shapes
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        reports.daily_step_report(tables, [1, 2], "2021-11-13", 2).collect()


def test_null_and_zero_are_no_conflict(spark):
    base = golden.golden_tables(spark)
    shapes = base.answer_to_shape.union(
        spark.createDataFrame(
            [(507, golden.ts("2021-11-13 11:00:00"), "line", None)], base.answer_to_shape.schema
        )
    )
    tables = reports.SourceTables(base.submission, base.task, base.step, base.answer, shapes)
    out = reports.daily_step_report(tables, [1, 2], "2021-11-13", 1)
    assert golden.rows(out) == golden.EXPECTED_STEP1


def test_session_time_zone_does_not_matter(spark, tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        out = golden.rows(reports.daily_step_report(tables, [1, 2], "2021-11-13", 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out == golden.EXPECTED_STEP1


def test_repeated_input_rows_change_nothing(spark):
    base = golden.golden_tables(spark)
    doubled = reports.SourceTables(
        base.submission,
        base.task,
        base.step,
        base.answer.unionAll(base.answer),
        base.answer_to_shape.unionAll(base.answer_to_shape),
    )
    out = reports.daily_step_report(doubled, [1, 2], "2021-11-13", 1)
    assert golden.rows(out) == golden.EXPECTED_STEP1


def test_step_pair_report(tables):
    out = reports.step_pair_report(tables, [1, 2], "2021-11-13", "2021-11-14")
    got = {tuple(r) for r in out.collect()}
    day = dt.date(2021, 11, 13)
    assert got == {
        ("1", day, "A", "box", 2, 10, 1, 5),
        ("1", day, "A", None, 1, None, None, None),
        ("1", day, "A", "polygon", 1, 2, None, None),
        ("1", day, "B", None, 2, None, None, None),
        ("1", day, "E", "line", 1, None, None, None),
        ("1", day, "E", "point", 1, None, None, None),
    }


def test_reports_over_catalog_views(spark):
    from shapetally.sources import catalog_sources

    base = golden.golden_tables(spark)
    for name, frame in base.views().items():
        # Extra columns in a table are ignored; declared ones are cast.
        frame.withColumn("extra", F.lit(1)).createOrReplaceTempView(name)
    tables = catalog_sources(spark)
    out = reports.daily_step_report(tables, [1, 2], "2021-11-13", 1)
    assert golden.rows(out) == golden.EXPECTED_STEP1


def test_dashboard_views_equal_the_separate_views(spark, tables):
    views = reports.dashboard_views(tables, [1, 2, 9], "2021-11-12", "2021-11-15")
    for name, view in views.items():
        alone = getattr(reports, name)(tables, [1, 2, 9], "2021-11-12", "2021-11-15")
        assert view.schema == alone.schema, name
        assert golden.rows(view) == golden.rows(alone), name
