"""Request-driven streams, submission intake and the load jobs, end to end."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shapetally import jobs, schemas
from shapetally.session import path_exists
from shapetally.sinks.writers import read_table
from shapetally.sources.tables import load_sources
from shapetally.streaming import intake
from shapetally.streaming import requests as request_stream
from tests import golden

T0 = dt.datetime(2021, 11, 14, 4, 0)
REPORT_COLS = schemas.REPORT.fieldNames()


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden-sources"))
    for name, frame in golden.golden_tables(spark).views().items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    ranges = spark.createDataFrame(
        [(1, 1, "2021-11-12", "2021-11-12"), (2, 2, "2021-11-13", "2021-11-14"), (3, 2, "2021-11-14", "2021-11-14")],
        schemas.BACKFILL_RANGE,
    )
    ranges.write.parquet(f"{folder}/backfill_range.parquet")
    requests = spark.createDataFrame(
        [
            ("m1", T0, "Date", ("2021-11-13", "1")),
            ("m1", T0, "Date", ("2021-11-13", "1")),
            ("m2", T0, "Date", ("2021-11-13", "7")),
        ],
        schemas.PULL_REQUEST,
    )
    requests.write.parquet(f"{folder}/pull_request.parquet")
    return folder


def _report_rows(df):
    return golden.rows(df.select(*REPORT_COLS))


def test_request_stream_restart_and_redelivery(spark, source_dir, scratch):
    incoming = f"{scratch}/incoming"
    tables = request_stream.StepTables(f"{scratch}/warehouse")
    checkpoint = f"{scratch}/checkpoint"
    sources = load_sources(spark, source_dir)

    def run():
        stream = spark.readStream.schema(schemas.PULL_REQUEST).parquet(incoming)
        request_stream.serve_requests(stream, sources, tables, checkpoint, [1, 2]).awaitTermination()

    first = spark.createDataFrame(
        [("m1", T0, "Date", ("2021-11-13", "1")), ("m2", T0, "Date", ("2021-11-13", "9"))],
        schemas.PULL_REQUEST,
    )
    first.write.mode("append").parquet(incoming)
    run()
    served = request_stream.served_reports(spark, tables)
    assert _report_rows(served) == golden.EXPECTED_STEP1
    # A redelivery, a repeat under a new id, a late step-2 request, a reject.
    second = spark.createDataFrame(
        [
            ("m1", T0, "Date", ("2021-11-13", "1")),
            ("m3", T0, "Date", ("2021-11-13", "1")),
            ("m4", T0 + dt.timedelta(days=9), "Date", ("2021-11-13", "2")),
            ("m5", T0, "Date", None),
        ],
        schemas.PULL_REQUEST,
    )
    second.write.mode("append").parquet(incoming)
    run()
    served = request_stream.served_reports(spark, tables)
    assert served.count() == 7
    assert golden.rows(served.where("step = 1").select(*REPORT_COLS)) == golden.EXPECTED_STEP1
    assert golden.rows(served.where("step = 2").select(*REPORT_COLS)) == golden.EXPECTED_STEP2
    rejected = spark.read.parquet(tables.rejected)
    assert sorted(r["reason"] for r in rejected.collect()) == ["invalid_step", "no_attributes"]
    # Nothing new: a restart processes nothing and changes nothing.
    run()
    assert request_stream.served_reports(spark, tables).count() == 7


def test_submission_intake_replay_and_restart(spark, scratch):
    incoming = f"{scratch}/incoming"
    store = f"{scratch}/store"
    checkpoint = f"{scratch}/checkpoint"
    rows = golden.SUBMISSIONS

    def run():
        stream = spark.readStream.schema(schemas.SUBMISSION).option("maxFilesPerTrigger", 1).parquet(incoming)
        intake.intake_submissions(stream, store, checkpoint).awaitTermination()

    spark.createDataFrame(rows[:10], schemas.SUBMISSION).write.mode("append").parquet(incoming)
    spark.createDataFrame(rows[5:12] + rows[5:7], schemas.SUBMISSION).write.mode("append").parquet(incoming)
    run()
    spark.createDataFrame(rows, schemas.SUBMISSION).write.mode("append").parquet(incoming)
    run()
    stored = intake.stored_submissions(spark, store)
    assert stored.count() == len(rows)
    assert stored.select("id").distinct().count() == len(rows)
    first = stored.where("id = 1").first()
    assert first["reporting_day"] == dt.date(2021, 11, 13)
    assert stored.where("id = 5").first()["reporting_day"] == dt.date(2021, 11, 12)


def test_daily_pull_appends_each_run(spark, source_dir, scratch):
    warehouse = f"{scratch}/wh"
    one = jobs.daily_pull(spark, source_dir, [1, 2], "2021-11-13", "1", warehouse=warehouse)
    assert _report_rows(one) == golden.EXPECTED_STEP1
    assert one.select("ingestion_timestamp").distinct().count() == 1
    two = jobs.daily_pull(spark, source_dir, [1, 2], "2021-11-13", "1", warehouse=warehouse)
    assert two.count() == 6
    stored = read_table(spark, request_stream.StepTables(warehouse).step_table(1), schemas.STORED_REPORT)
    assert stored.count() == 12
    assert not path_exists(spark, request_stream.StepTables(warehouse).step_table(2))


def test_daily_pull_rejects_before_writing(spark, source_dir, scratch):
    warehouse = f"{scratch}/wh"
    for day, step in [("2021-11-13", "3"), ("2022-02-30", "1"), ("2021-11-13", "x")]:
        with pytest.raises(ValueError):
            jobs.daily_pull(spark, source_dir, [1, 2], day, step, warehouse=warehouse)
    assert not os.path.exists(warehouse)


def test_daily_pull_with_no_rows_writes_nothing(spark, source_dir, scratch):
    warehouse = f"{scratch}/wh"
    out = jobs.daily_pull(spark, source_dir, [1, 2], "2020-01-01", "1", warehouse=warehouse)
    assert out.count() == 0
    assert not path_exists(spark, request_stream.StepTables(warehouse).step_table(1))


def test_range_pull_replaces_and_keeps_on_empty(spark, source_dir, scratch):
    warehouse = f"{scratch}/wh"
    out = jobs.range_pull(spark, source_dir, [9], "2021-11-01", "2021-12-01", warehouse=warehouse)
    assert _report_rows(out) == golden.EXPECTED_RANGE
    empty = jobs.range_pull(spark, source_dir, [9], "2020-01-01", "2020-02-01", warehouse=warehouse)
    assert empty.count() == 0
    stored = read_table(spark, f"{warehouse}/range_report", schemas.STORED_REPORT)
    assert _report_rows(stored) == golden.EXPECTED_RANGE


def test_backfill_load_is_repeatable(spark, source_dir, scratch):
    warehouse = f"{scratch}/wh"
    first = jobs.backfill_load(spark, source_dir, [1, 2], warehouse=warehouse)
    expected = {(1, "1", dt.date(2021, 11, 12), "A", None, 1, None), (2, "1", dt.date(2021, 11, 13), "A", "box", 1, 5)}
    assert golden.rows(first.drop("ingestion_timestamp")) == expected
    again = jobs.backfill_load(spark, source_dir, [1, 2], warehouse=warehouse)
    assert golden.rows(again.drop("ingestion_timestamp")) == expected
    stored = read_table(spark, request_stream.StepTables(warehouse).step_table(2), schemas.STORED_REPORT)
    assert stored.count() == 1


def test_request_stream_job_equals_backfill_of_requested_pairs(spark, source_dir):
    served = jobs.request_stream_pull(spark, source_dir, [1, 2])
    assert golden.rows(served.where("step = 1").select(*REPORT_COLS)) == golden.EXPECTED_STEP1
    assert served.where("step = 2").count() == 0


def test_publish_requests(spark, source_dir, scratch):
    out = jobs.backfill_requests_publish(spark, source_dir, f"{scratch}/requests")
    got = sorted((r["_date"], r["step"]) for r in out.collect())
    assert got == [("2021-11-12", "1"), ("2021-11-13", "2"), ("2021-11-14", "2"), ("2021-11-14", "2")]
    written = spark.read.json(f"{scratch}/requests")
    assert written.where(F.col("data") == "Date").count() == 4


def test_published_requests_feed_the_stream(spark, source_dir, scratch):
    published = f"{scratch}/published"
    jobs.backfill_requests_publish(spark, source_dir, published)
    tables = request_stream.StepTables(f"{scratch}/warehouse")
    stream = spark.readStream.schema(schemas.PULL_REQUEST).json(published)
    request_stream.serve_requests(
        stream, load_sources(spark, source_dir), tables, f"{scratch}/checkpoint", [1, 2]
    ).awaitTermination()
    served = request_stream.served_reports(spark, tables)
    assert golden.rows(served) == golden.rows(jobs.backfill_report(spark, source_dir, [1, 2]))


def test_requests_from_queue_records(spark):
    # Made-up queue records: one complete, one without headers, one missing a step.
    records = spark.createDataFrame(
        [
            (b"m1", b"Date", dt.datetime(2021, 11, 14, 4, 0), [("_date", b"2021-11-13"), ("step", b"1")]),
            (b"m2", b"Date", dt.datetime(2021, 11, 14, 4, 0), []),
            (b"m3", b"Date", dt.datetime(2021, 11, 14, 4, 0), [("_date", b"2021-11-13")]),
        ],
        "key binary, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        requests = request_stream.requests_from_messages(records)
        from shapetally.plans.requests import request_validation

        out = {r["message_id"]: r for r in request_validation(requests).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["m1"]["request_day"] == dt.date(2021, 11, 13) and out["m1"]["step"] == 1
    assert out["m1"]["publish_time"] == dt.datetime(2021, 11, 14, 4, 0)
    assert out["m2"]["reason"] == "no_attributes"
    assert out["m3"]["reason"] == "missing_attribute"


def test_request_logs_are_written_once_per_batch(spark, scratch):
    log = f"{scratch}/log"
    frame = spark.createDataFrame(
        [("m1", T0, "no_attributes", None)],
        "message_id string, publish_time timestamp_ntz, reason string, attributes string",
    )
    for _ in range(2):  # the same batch, replayed
        request_stream.log_batch(frame, log, request_stream.REJECTED_SCHEMA, 7)
    request_stream.log_batch(frame, log, request_stream.REJECTED_SCHEMA, 8)
    stored = spark.read.schema(request_stream.REJECTED_SCHEMA).parquet(log)
    assert sorted(r["batch_id"] for r in stored.collect()) == [7, 8]


def test_request_stream_survives_a_failed_batch(spark, source_dir, scratch, monkeypatch):
    incoming = f"{scratch}/incoming"
    tables = request_stream.StepTables(f"{scratch}/warehouse")
    checkpoint = f"{scratch}/checkpoint"
    sources = load_sources(spark, source_dir)
    spark.createDataFrame(
        [("m1", T0, "Date", ("2021-11-13", "1")), ("m2", T0, "Date", ("2021-11-13", "2"))],
        schemas.PULL_REQUEST,
    ).write.parquet(incoming)

    real_log = request_stream.log_batch
    failures = []

    def failing_log(frame, target, schema, batch_id):
        # Fail once, after the step tables were written, before the batch is logged.
        if target == tables.accepted and not failures:
            failures.append(batch_id)
            raise RuntimeError("lost executor")
        real_log(frame, target, schema, batch_id)

    monkeypatch.setattr(request_stream, "log_batch", failing_log)

    def run():
        stream = spark.readStream.schema(schemas.PULL_REQUEST).parquet(incoming)
        request_stream.serve_requests(stream, sources, tables, checkpoint, [1, 2]).awaitTermination()

    with pytest.raises(Exception):
        run()
    run()  # the failed batch is replayed from the checkpoint
    served = request_stream.served_reports(spark, tables)
    assert golden.rows(served.where("step = 1").select(*REPORT_COLS)) == golden.EXPECTED_STEP1
    assert golden.rows(served.where("step = 2").select(*REPORT_COLS)) == golden.EXPECTED_STEP2
    assert served.count() == 7
    accepted = spark.read.schema(request_stream.ACCEPTED_SCHEMA).parquet(tables.accepted)
    assert sorted(r["message_id"] for r in accepted.collect()) == ["m1", "m2"]


def test_intake_survives_a_failure_after_writing(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    incoming = f"{scratch}/incoming"
    store = f"{scratch}/store"
    checkpoint = f"{scratch}/checkpoint"
    spark.createDataFrame(golden.SUBMISSIONS, schemas.SUBMISSION).write.parquet(incoming)
    real_parquet = DataFrameWriter.parquet
    failures = []

    def write_then_fail(self, path, *args, **kwargs):
        real_parquet(self, path, *args, **kwargs)
        # The rows are stored, then the batch dies before it is committed.
        if path == store and not failures:
            failures.append(path)
            raise RuntimeError("lost executor")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)

    def run():
        stream = spark.readStream.schema(schemas.SUBMISSION).parquet(incoming)
        intake.intake_submissions(stream, store, checkpoint).awaitTermination()

    with pytest.raises(Exception):
        run()
    run()  # the batch is replayed and meets its own stored rows
    stored = intake.stored_submissions(spark, store)
    assert stored.count() == len(golden.SUBMISSIONS)
    assert stored.select("id").distinct().count() == len(golden.SUBMISSIONS)
