"""Load semantics of the report writers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapetally import schemas
from shapetally.plans import reports
from shapetally.sinks import writers
from shapetally.streaming.requests import StepTables, load_step_days
from tests import golden

DAY = dt.date(2021, 11, 13)


@pytest.fixture(scope="module")
def tables(spark):
    return golden.golden_tables(spark)


def _step1(tables):
    return reports.daily_step_report(tables, [1, 2], DAY, 1)


def test_append_twice_keeps_both(spark, tables, scratch):
    target = f"{scratch}/t"
    writers.append_load(_step1(tables), target, schemas.REPORT)
    writers.append_load(_step1(tables), target, schemas.REPORT)
    assert writers.read_table(spark, target, schemas.REPORT).count() == 12


def test_replace_days_twice_equals_once(spark, tables, scratch):
    target = f"{scratch}/t"
    days = spark.createDataFrame([(DAY,)], "day date")
    for _ in range(2):
        writers.replace_days(_step1(tables), target, days, schemas.REPORT)
    stored = writers.read_table(spark, target, schemas.REPORT)
    assert golden.rows(stored.select(*schemas.REPORT.fieldNames())) == golden.EXPECTED_STEP1


def test_day_that_becomes_empty_is_cleared(spark, tables, scratch):
    target = f"{scratch}/t"
    days = spark.createDataFrame([(DAY,), (DAY + dt.timedelta(days=1),)], "day date")
    other = spark.createDataFrame(
        [("1", DAY + dt.timedelta(days=1), "Z", None, 1, None)], schemas.REPORT
    )
    step2 = reports.daily_step_report(tables, [1, 2], DAY, 2)
    writers.replace_days(step2.unionByName(other), target, days, schemas.REPORT)
    moved = [(100, 1, 3, "completed") if t[0] == 100 else t for t in golden.TASKS]
    later = golden.golden_tables(spark, tasks=moved)
    again = reports.daily_step_report(later, [1, 2], DAY, 2)
    assert again.count() == 0
    only_day = spark.createDataFrame([(DAY,)], "day date")
    writers.replace_days(again, target, only_day, schemas.REPORT)
    stored = writers.read_table(spark, target, schemas.REPORT)
    assert stored.where(F.col("submission_date") == DAY).count() == 0
    assert stored.where(F.col("submission_date") == DAY + dt.timedelta(days=1)).count() == 1


def test_empty_overwrite_leaves_table(spark, tables, scratch):
    target = f"{scratch}/t"
    writers.overwrite_load(_step1(tables), target, schemas.REPORT)
    empty = spark.createDataFrame([], schemas.REPORT)
    result = writers.overwrite_load(empty, target, schemas.REPORT)
    assert result.skipped and result.rows == 0
    assert writers.read_table(spark, target, schemas.REPORT).count() == 6


def test_overwrite_replaces(spark, tables, scratch):
    target = f"{scratch}/t"
    writers.overwrite_load(_step1(tables), target, schemas.REPORT)
    step2 = reports.daily_step_report(tables, [1, 2], DAY, 2)
    result = writers.overwrite_load(step2, target, schemas.REPORT)
    assert result.rows == 1
    assert golden.rows(writers.read_table(spark, target, schemas.REPORT)) == golden.EXPECTED_STEP2


def test_missing_mode_is_an_error(tables, scratch):
    with pytest.raises(ValueError):
        writers.guarded_load(_step1(tables), f"{scratch}/t", None, schemas.REPORT)


def test_schema_is_enforced(spark, tables, scratch):
    with pytest.raises(ValueError):
        writers.append_load(_step1(tables).withColumn("extra", F.lit(1)), f"{scratch}/t", schemas.REPORT)
    target = f"{scratch}/u"
    writers.append_load(_step1(tables), target, schemas.REPORT)
    with pytest.raises(ValueError):
        writers.append_load(
            _step1(tables).withColumn("ingestion_timestamp", F.lit(None).cast("timestamp_ntz")),
            target,
            schemas.STORED_REPORT,
        )


def test_schema_load_with_and_without_a_declared_schema(spark, scratch):
    frame = spark.createDataFrame([("box", 3)], "shape string, n int")
    writers.schema_load(frame, f"{scratch}/own", "append")
    assert spark.read.parquet(f"{scratch}/own").schema.simpleString() == "struct<shape:string,n:int>"
    declared = T.StructType([T.StructField("n", T.LongType()), T.StructField("shape", T.StringType())])
    writers.schema_load(frame, f"{scratch}/declared", "append", declared)
    stored = spark.read.parquet(f"{scratch}/declared")
    assert stored.schema.simpleString() == "struct<n:bigint,shape:string>" and [tuple(r) for r in stored.collect()] == [(3, "box")]
    with pytest.raises(ValueError, match="stored table"):
        writers.schema_load(frame, f"{scratch}/declared", "append")


def test_reset_filled_and_missing(spark, tables, scratch):
    filled = f"{scratch}/filled"
    writers.append_load(_step1(tables), filled, schemas.REPORT)
    for target in (filled, f"{scratch}/missing"):
        writers.reset_table(spark, target, schemas.REPORT)
        stored = spark.read.parquet(target)
        assert stored.count() == 0
        assert stored.schema == schemas.REPORT or [f.name for f in stored.schema] == schemas.REPORT.fieldNames()


def test_json_insert_rejects_batch_with_bad_row(spark, tables, scratch):
    target = f"{scratch}/t"
    writers.reset_table(spark, target, schemas.REPORT)
    records = [
        '{"project_id": "1", "submission_date": "2021-11-13", "task_id": "A", "shape_type": "box", '
        '"last_submission_count": 2, "last_submission_shape_count": 10}',
        '{"project_id": "1", "submission_date": "2021-11-13", "task_id": "B", '
        '"last_submission_count": 2}',
        # A made-up bad record: text in a BIGINT field.
        '{"project_id": "1", "submission_date": "2021-11-13", "task_id": "C", '
        '"last_submission_count": "two"}',
    ]
    frame = spark.createDataFrame([(r,) for r in records], "value string")
    errors, result = writers.insert_json_rows(frame, target, schemas.REPORT)
    assert errors.count() == 1
    assert "last_submission_count" in errors.first()["error"]
    assert result.skipped
    assert writers.read_table(spark, target, schemas.REPORT).count() == 0
    errors, result = writers.insert_json_rows(frame, target, schemas.REPORT, skip_invalid=True)
    assert result.rows == 2
    assert writers.read_table(spark, target, schemas.REPORT).count() == 2


def test_json_insert_reports_unknown_and_malformed(spark, scratch):
    target = f"{scratch}/t"
    writers.reset_table(spark, target, schemas.REPORT)
    # Made-up records: an unknown field and text that is not JSON.
    frame = spark.createDataFrame([('{"colour": "red"}',), ("{not json",)], "value string")
    errors, _ = writers.insert_json_rows(frame, target, schemas.REPORT)
    reasons = sorted(r["error"] for r in errors.collect())
    assert reasons[0] == "malformed record"
    assert reasons[1].startswith("unknown fields: colour")


def test_step_tables_route_by_step(spark, tables, scratch):
    pairs = spark.createDataFrame([(DAY, 1), (DAY, 2)], "day date, step int")
    report = reports.backfill_report(tables, [1, 2], pairs)
    step_tables = StepTables(scratch)
    written = load_step_days(report, pairs, step_tables)
    assert written == 7
    one = writers.read_table(spark, step_tables.step_table(1), schemas.STORED_REPORT)
    two = writers.read_table(spark, step_tables.step_table(2), schemas.STORED_REPORT)
    assert golden.rows(one.drop("ingestion_timestamp").select(*schemas.REPORT.fieldNames())) == golden.EXPECTED_STEP1
    assert golden.rows(two.drop("ingestion_timestamp").select(*schemas.REPORT.fieldNames())) == golden.EXPECTED_STEP2
    assert one.select("ingestion_timestamp").distinct().count() == 1


def test_replace_days_leaves_other_days_alone(spark, tables, scratch):
    target = f"{scratch}/t"
    later = DAY + dt.timedelta(days=1)
    kept = spark.createDataFrame([("1", later, "Z", None, 1, None)], schemas.REPORT)
    writers.replace_days(kept, target, spark.createDataFrame([(later,)], "day date"), schemas.REPORT)
    # Rows of a day that was not requested are not written.
    stray = spark.createDataFrame([("1", later, "Y", None, 5, None)], schemas.REPORT)
    only_day = spark.createDataFrame([(DAY,)], "day date")
    writers.replace_days(_step1(tables).unionByName(stray), target, only_day, schemas.REPORT)
    stored = writers.read_table(spark, target, schemas.REPORT)
    assert {r["task_id"] for r in stored.where(F.col("submission_date") == later).collect()} == {"Z"}
    assert stored.where(F.col("submission_date") == DAY).count() == 6


def test_many_days_that_become_empty_are_cleared(spark, scratch):
    target = f"{scratch}/t"
    days = [DAY + dt.timedelta(days=i) for i in range(12)]
    rows = spark.createDataFrame([("1", d, "A", None, 1, None) for d in days], schemas.REPORT)
    requested = spark.createDataFrame([(d,) for d in days], "day date")
    writers.replace_days(rows, target, requested, schemas.REPORT)
    keep = rows.where(F.col("submission_date") == days[0])
    writers.replace_days(keep, target, requested, schemas.REPORT)
    stored = writers.read_table(spark, target, schemas.REPORT)
    assert [r["submission_date"] for r in stored.collect()] == [days[0]]
