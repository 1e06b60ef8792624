"""Audits, progress views and details against rows worked out by hand from the fixture."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from shapetally import schemas
from shapetally.operators.joins import join_task
from shapetally.plans import audits, progress, reports
from tests.golden import D, golden_tables, rows, ts

DAY = D(2021, 11, 13)
RANGE = ("2021-11-01", "2021-12-01")


def test_time_mismatches(spark):
    tables = golden_tables(spark)
    assert rows(audits.answer_timestamp_mismatch_audit(tables)) == {
        (506, 7, ts("2021-11-13 09:00:01"), ts("2021-11-13 09:00:00"), 1_000_000)
    }
    assert rows(audits.shape_timestamp_mismatch_audit(tables)) == {
        (504, "box", ts("2021-11-13 20:00:00"), ts("2021-11-14 03:29:59.999999"), -26_999_999_999),
        (506, "box", ts("2021-11-13 09:00:00"), ts("2021-11-13 09:00:01"), -1_000_000),
    }


def test_references_and_projects(spark):
    tables = golden_tables(spark)
    assert rows(audits.orphan_reference_audit(tables)) == {
        ("submission.task_id", 17, 1, 1),
        ("submission.step_id", 16, 0, 0),
        ("answer.submission_id", 11, 0, 0),
        ("answer_to_shape.answer_id", 13, 0, 0),
    }
    assert rows(audits.project_mismatch_audit(tables)) == {(10, 1, 2, 2), (15, 1, 9, 1), (16, 1, 1, 9), (17, 9, 1, 1)}


def test_conflicts_and_repeats(spark):
    tables = golden_tables(spark)
    assert rows(audits.shape_count_conflicts(tables)) == set()
    unknown = spark.createDataFrame([(501, ts("2021-11-13 03:30:00"), "box", None)], schemas.ANSWER_TO_SHAPE)
    clash = replace(tables, answer_to_shape=tables.answer_to_shape.union(unknown))
    assert rows(audits.shape_count_conflicts(clash)) == {(501, ts("2021-11-13 03:30:00"), "box", 2, 0, 3)}
    extra = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (None, None), (None, None)], "id int, note string")
    assert rows(audits.repeated_row_counts({"answer": tables.answer, "notes": extra})) == {("answer", 11, 10, 1), ("notes", 5, 3, 2)}


def test_progress(spark):
    tables = golden_tables(spark)
    day = "2021-11-13"
    assert rows(progress.task_round_progress(tables)) == {
        (100, 2, 5, ts(f"{day} 03:29:59.999999"), ts("2021-11-14 03:30:00"), True),
        (100, 1, 1, ts(f"{day} 12:00:00"), ts(f"{day} 12:00:00"), False),
        (101, 1, 4, ts(f"{day} 08:00:00"), ts(f"{day} 19:00:00"), True),
        (102, 1, 1, ts(f"{day} 10:00:00"), ts(f"{day} 10:00:00"), True),
        (103, 2, 1, ts(f"{day} 10:00:00"), ts(f"{day} 10:00:00"), False),
        (104, 1, 1, ts(f"{day} 11:00:00"), ts(f"{day} 11:00:00"), True),
        (105, 1, 2, ts(f"{day} 14:00:00"), ts(f"{day} 17:00:00"), True),
        (999, 1, 1, ts(f"{day} 16:00:00"), ts(f"{day} 16:00:00"), False),
    }
    assert rows(progress.tasks_without_current_submission(tables)) == {(103, 1, 3, "approved")}
    assert rows(progress.step_handoff_lag(tables)) == {
        (100, 2, ts(f"{day} 03:29:59.999999"), ts(f"{day} 13:00:00"), 34_200_000_001)
    }


def test_details_and_totals(spark):
    tables = golden_tables(spark)
    assert rows(reports.report_detail(tables, [9], *RANGE)) == {(9, DAY, 105, "F", 12, 509, "box", 6)}
    assert rows(reports.project_day_summary(tables, [9], *RANGE)) == {(9, DAY, None, 1, 1, 6)}
    assert rows(reports.shape_type_daily_totals(tables, [9], *RANGE)) == {(9, DAY, "box", 1, 6)}
    digest = hashlib.md5(b"10011508box").digest()
    halves = [int.from_bytes(half, "big", signed=True) for half in (digest[:8], digest[8:])]
    assert rows(reports.shape_key_fingerprint(tables, [1, 2], "2021-11-13", 2)) == {(100, 11, 508, "box", "10011508box", *halves)}


def test_backfill_row_counts(spark):
    days = [(D(2021, 11, 12), 1), (DAY, 1), (DAY, 2), (D(2021, 11, 20), 2)]
    pairs = spark.createDataFrame(days, "day date, step int")
    counts = rows(reports.backfill_row_counts(golden_tables(spark), [1, 2], pairs))
    assert counts == {(1, days[0][0], 1), (1, DAY, 6), (2, DAY, 1), (2, days[3][0], 0)}


def test_join_task_keeps_each_submission_once(spark):
    tables = golden_tables(spark)
    tasks = tables.task.where("id = 100").union(tables.task.where("id = 100"))
    assert {r[0] for r in join_task(tables.submission, tasks).collect()} == {1, 2, 3, 4, 5, 11}
