"""The first and last calendar days, distant days, and sessions outside UTC."""

from __future__ import annotations

import datetime as dt

import pytest

from shapetally import jobs, schemas
from shapetally.functions.scalar import micros_between
from shapetally.operators.calendar import step_calendar, step_day_pairs
from shapetally.plans import reports
from shapetally.plans.requests import validate_requests
from shapetally.plans.stored import stored_report_drift
from shapetally.sinks.writers import replace_days, stored_days
from shapetally.sources.tables import catalog_table
from shapetally.streaming.requests import StepTables
from tests.golden import EXPECTED_BACKFILL, EXPECTED_RANGE, D, golden_tables, rows


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_ranges_up_to_the_last_day(spark):
    tables = golden_tables(spark)
    assert rows(reports.range_report(tables, [9], "0001-01-01", "9999-12-31")) == EXPECTED_RANGE
    assert rows(reports.daily_step_report(tables, [9], "9999-12-31", 1)) == set()
    window = spark.createDataFrame([(1, 2, "2021-11-13", "9999-12-31")], "range_id int, step int, start_date string, end_date string")
    pairs = step_day_pairs(step_calendar(window))
    assert rows(reports.backfill_report(tables, [1, 2], pairs)) == {r for r in EXPECTED_BACKFILL if r[0] == 2}


def test_no_year_zero(spark):
    asked = [("a", ("9999-12-31", "1")), ("b", ("0000-01-01", "1")), ("c", ("0001-01-01", "2"))]
    frame = spark.createDataFrame(asked, "message_id string, attributes struct<_date string, step string>")
    checked = {r.message_id: (r.request_day, r.reason) for r in validate_requests(frame).collect()}
    assert checked == {"a": (D(9999, 12, 31), None), "b": (None, "invalid_date"), "c": (D(1, 1, 1), None)}


def test_distant_days_are_read_apart(spark):
    days = [D(2020, 1, 1), D(2020, 1, 2), D(2021, 11, 13), D(9999, 12, 31)]
    pairs = spark.createDataFrame([(d, s) for d in days for s in (1, 2)], "day date, step int")
    assert reports.calendar_windows(pairs) == [
        (D(2020, 1, 1), D(2020, 1, 3)), (D(2021, 11, 13), D(2021, 11, 14)), (D(9999, 12, 31), None)
    ]
    assert reports.calendar_windows(pairs, most=2) == [(D(2020, 1, 1), D(2021, 11, 14)), (D(9999, 12, 31), None)]
    assert reports.calendar_windows(pairs.limit(0)) == []


def test_steps_are_met_before_tasks_are_shuffled(spark):
    plan = reports.daily_step_report(golden_tables(spark), [1, 2], "2021-11-13", 1)._jdf.queryExecution().optimizedPlan().toString()
    # The plan prints the outer join first.
    assert 0 < plan.index("_task_round#") < plan.index("_step_id#")


def test_replacing_a_long_calendar_lists_the_table_once(spark, scratch):
    target, schema = f"{scratch}/report", schemas.STORED_REPORT
    stamp = dt.datetime(2024, 1, 1)
    old = [("1", D(2024, 1, n), "A", "box", 1, 1, stamp) for n in (1, 2, 3)]
    every_day = spark.sql("select explode(sequence(date'0001-01-01', date'9999-12-31')) as day")
    replace_days(spark.createDataFrame(old, schema), target, every_day, schema)
    replace_days(spark.createDataFrame(old[:1], schema), target, every_day.where("day <> '2024-01-03'"), schema)
    assert {r.submission_date for r in spark.read.parquet(target).collect()} == {D(2024, 1, 1), D(2024, 1, 3)}
    assert sorted(stored_days(spark, target, every_day.where("day > '2024-01-01'"))) == [D(2024, 1, 2), D(2024, 1, 3)]


def test_drift_of_a_day_loaded_without_rows(spark, scratch):
    loaded = spark.createDataFrame([(D(2021, 11, 13), 2)], "day date, step int")
    drift = stored_report_drift(spark.createDataFrame([], schemas.STORED_STEP_REPORT), golden_tables(spark), [1, 2], loaded).collect()
    assert [(r.step, r.submission_date, r.status) for r in drift] == [(2, D(2021, 11, 13), "added")]
    assert StepTables(scratch).step_table(2).startswith(scratch)


def test_times_do_not_follow_the_session_zone(spark, los_angeles):
    # 02:00 to 03:00 does not exist there on this day.
    times = spark.sql("select timestamp_ntz'2025-03-09 02:59:59' as a, timestamp_ntz'2025-03-09 03:00:00.5' as b")
    assert times.select(micros_between("a", "b")).first()[0] == -1_500_000
    # Both instants read 01:30 there on the day the clocks go back.
    instants = "select timestamp'2025-11-02 08:30:00.25+00:00' as at union all select timestamp'2025-11-02 09:30:00.25+00:00'"
    spark.sql(instants).createOrReplaceTempView("zoned_times")
    declared = schemas.T.StructType([schemas.T.StructField("at", schemas.T.TimestampNTZType())])
    read = {r.at for r in catalog_table(spark, "zoned_times", declared).collect()}
    assert read == {dt.datetime(2025, 11, 2, hour, 30, 0, 250_000) for hour in (8, 9)}


def test_submission_stream_resumes_from_its_store(spark, data_dir, scratch):
    first = jobs.submission_stream_intake(spark, f"{data_dir}/sf0.001", store=f"{scratch}/submissions").count()
    assert first == jobs.submission_stream_intake(spark, f"{data_dir}/sf0.001", store=f"{scratch}/submissions").count() > 0
