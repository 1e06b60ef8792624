"""Requests with odd text, and files that reach a stream late (all made up)."""

import os
import time

import pytest

from shapetally.__main__ import main
from shapetally.jobs import parse_request
from shapetally.sources.tables import stream_table


def test_day_text_must_match_whole():
    with pytest.raises(ValueError):
        parse_request("2025-06-14\n", "1")


def test_unknown_step_is_an_error():
    with pytest.raises(SystemExit):
        main(["daily_step_report", "/nowhere", "--step", "x"])


def test_late_file_is_read(spark, scratch):
    schema = spark.range(1).schema
    source, out, state = (f"{scratch}/{n}" for n in ("late.parquet", "out", "state"))

    def run():
        stream = stream_table(spark, scratch, "late", schema).writeStream.format("parquet")
        stream.option("checkpointLocation", state).trigger(availableNow=True).start(out).awaitTermination()
        return sorted(r.id for r in spark.read.parquet(out).collect())

    spark.range(0, 1).coalesce(1).write.parquet(source)
    assert run() == [0]
    before = set(os.listdir(source))
    spark.range(5, 6).coalesce(1).write.mode("append").parquet(source)
    old = time.time() - 10 * 86_400
    for name in set(os.listdir(source)) - before:
        os.utime(f"{source}/{name}", (old, old))
    assert run() == [0, 5]
