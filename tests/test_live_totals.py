"""Live totals from three streams: order, batching, replays and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shapetally import schemas
from shapetally.streaming import live_totals

NOON = dt.datetime(2021, 11, 13, 12)
EARLY = dt.datetime(2021, 11, 14, 3, 29)  # still belongs to the 13th
SUBMISSIONS = [
    (1, 1, 100, "A", 11, 1, NOON),
    (2, 1, 100, "A", 11, 1, EARLY),
    (3, 2, None, None, None, None, dt.datetime(2021, 11, 14, 3, 30)),  # nothing belongs to it
    (4, 2, 101, "B", 11, 1, NOON),  # one key with two counts
    (5, 2, 101, "B", 11, 1, None),
]
ANSWERS = [
    (10, 1, 1, NOON), (11, 1, 1, NOON), (11, 1, 1, NOON),
    (12, 1, 1, EARLY),  # another time than its submission's
    (13, 2, 1, EARLY), (14, 4, 2, NOON), (15, 5, 2, None), (16, 99, 2, NOON),
]
SHAPES = [
    (10, NOON, "box", 3), (10, NOON, "box", 3), (10, NOON, None, 2), (11, NOON, "box", None),
    (11, EARLY, "line", 50), (13, None, "box", 50), (14, NOON, "box", 1), (14, NOON, "box", 2), (15, None, "box", 9),
]
WANT = {
    (1, 1, dt.date(2021, 11, 13), 2, 5),
    (2, 1, dt.date(2021, 11, 13), 1, 0),
    (3, 2, dt.date(2021, 11, 14), 0, 0),
    (4, 2, dt.date(2021, 11, 13), 1, None),
    (5, 2, None, 0, 0),
}
TABLES = {"submission": SUBMISSIONS, "answer": ANSWERS, "answer_to_shape": SHAPES}


def _deliver(spark, folder, name, rows):
    frame = spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]).coalesce(1)
    frame.write.mode("append").parquet(f"{folder}/{name}")


def _run(spark, folder, store):
    streams = [
        spark.readStream.schema(schemas.SOURCE_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}")
        for name in TABLES
    ]
    live_totals.keep_live_totals(live_totals.arriving_rows(*streams), store).awaitTermination()
    return {tuple(r) for r in live_totals.live_totals(spark, store).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_with_replays(spark, scratch, seed):
    rng = random.Random(seed)
    for name, rows in TABLES.items():
        rows = rng.sample(rows, len(rows))
        cut = rng.randrange(1, len(rows))
        for part in (rows[:cut], rows[cut:], rng.sample(rows, 2)):
            _deliver(spark, f"{scratch}/in", name, part)
    assert _run(spark, f"{scratch}/in", f"{scratch}/store") == WANT


def test_late_rows_update_totals_after_a_restart(spark, scratch):
    for name, rows in TABLES.items():
        _deliver(spark, f"{scratch}/in", name, rows if name == "answer_to_shape" else [])
    assert _run(spark, f"{scratch}/in", f"{scratch}/store") == set()
    _deliver(spark, f"{scratch}/in", "submission", SUBMISSIONS)
    assert {r[3:] for r in _run(spark, f"{scratch}/in", f"{scratch}/store")} == {(0, 0)}
    _deliver(spark, f"{scratch}/in", "answer", ANSWERS)
    assert _run(spark, f"{scratch}/in", f"{scratch}/store") == WANT


def test_failed_batch_runs_again(spark, scratch, monkeypatch):
    for name, rows in TABLES.items():
        _deliver(spark, f"{scratch}/in", name, rows)

    def fail(arrived):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(live_totals, "submission_totals", fail)
        with pytest.raises(Exception, match="stopped for the test"):
            _run(spark, f"{scratch}/in", f"{scratch}/store")
    stored = spark.read.parquet(f"{scratch}/store/arrived").count()
    assert _run(spark, f"{scratch}/in", f"{scratch}/store") == WANT
    assert spark.read.parquet(f"{scratch}/store/arrived").count() == stored
