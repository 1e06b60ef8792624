"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os

from shapetally.__main__ import JOBS, _options, main
from tests import golden


def test_every_job_is_offered():
    assert {"daily_step_report", "range_report", "backfill_load", "daily_pull"} <= set(JOBS)


def test_options_follow_the_signature():
    import argparse

    args = argparse.Namespace(
        projects="1,2", day="2021-11-13", step="1", start=None, end=None, warehouse="/w", n=None, store="/s", target=None
    )
    assert _options(args, JOBS["daily_step_report"]) == {"project_ids": [1, 2], "day": "2021-11-13", "step": 1}
    assert _options(args, JOBS["daily_pull"]) == {
        "project_ids": [1, 2],
        "day_text": "2021-11-13",
        "step_text": "1",
        "warehouse": "/w",
    }


def test_runs_a_report(spark, scratch):
    source = os.path.join(scratch, "sources")
    for name, frame in golden.golden_tables(spark).views().items():
        frame.write.parquet(f"{source}/{name}.parquet")
    out = os.path.join(scratch, "out")
    main(["daily_step_report", source, "--projects", "1,2", "--day", "2021-11-13", "--step", "1", "--out", out])
    assert golden.rows(spark.read.parquet(out)) == golden.EXPECTED_STEP1


def test_runs_a_load_job(spark, scratch):
    source = os.path.join(scratch, "sources")
    for name, frame in golden.golden_tables(spark).views().items():
        frame.write.parquet(f"{source}/{name}.parquet")
    warehouse = os.path.join(scratch, "warehouse")
    out = os.path.join(scratch, "out")
    main(["daily_pull", source, "--projects", "1,2", "--day", "2021-11-13", "--step", "2",
          "--warehouse", warehouse, "--out", out])
    stored = spark.read.parquet(f"{warehouse}/step_2_report")
    assert stored.count() == 1
    assert spark.read.parquet(out).count() == 1


def test_streams_can_name_their_store():
    import argparse

    args = argparse.Namespace(
        projects=None, day=None, step=None, start=None, end=None, warehouse=None, n=None, store="/s", target=None
    )
    assert _options(args, JOBS["submission_stream_intake"]) == {"store": "/s"}
