"""Refreshing changed groups, accounting for submissions and requests, landing sources."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shapetally import jobs, schemas
from shapetally.plans import reports
from shapetally.plans.audits import report_reconciliation
from shapetally.plans.refresh import refresh_step_reports
from shapetally.plans.reports import ReportScope
from shapetally.plans.reviews import review_backlog, review_credit
from shapetally.plans.snapshot import land_sources
from shapetally.plans.stored import report_version_history, request_outcome_audit
from shapetally.sources.tables import SourceTables
from tests import golden

D12, D13, D14 = (dt.date(2021, 11, day) for day in (12, 13, 14))
# Loads are stamped with Nairobi time, three hours ahead of UTC.
LOADED = dt.datetime(2021, 11, 20, 12)
BEFORE, AFTER = dt.datetime(2021, 11, 20, 8, 59), dt.datetime(2021, 11, 20, 9, 1)


def stored_rows(spark, *rows):
    return spark.createDataFrame([(*row, LOADED) for row in rows], schemas.STORED_STEP_REPORT)


def updates(spark, **changed):
    """Update times of all tasks: after the load for those named, before it for the rest."""
    ids = {f"t{task[0]}": task[0] for task in golden.TASKS}
    return spark.createDataFrame([(i, changed.get(n, BEFORE)) for n, i in ids.items()], schemas.TASK_UPDATE)


# Made up: what an earlier load left, with counts that no longer hold.
STALE = (1, "1", D13, "A", "box", 99, 99)
OTHER = (1, "1", D13, "B", None, 77, None)


def test_only_groups_of_changed_tasks_are_computed_again(spark):
    tables = golden.golden_tables(spark)
    result = refresh_step_reports(tables, updates(spark, t100=AFTER), stored_rows(spark, STALE, OTHER, OTHER), ReportScope.of([1, 2]))
    fresh = {(1, *row, True) for row in golden.EXPECTED_STEP1 if row[2] == "A"}
    assert golden.rows(result.rows) == fresh | {(*OTHER, False)}
    assert golden.rows(result.pairs) == {(D13, 1)}
    assert result.rows.count() == len(fresh) + 1  # the repeated row counts once


def test_a_task_without_update_time_counts_as_changed(spark):
    result = refresh_step_reports(golden.golden_tables(spark), updates(spark, t101=None), stored_rows(spark, STALE), ReportScope.of([1, 2]))
    # Nothing was stored for B, yet its rows appear.
    assert golden.rows(result.rows) == {(1, "1", D13, "B", None, 2, None, True), (*STALE, False)}


def test_a_changed_group_can_lose_all_its_rows(spark):
    gone = (1, "1", D13, "C", "box", 5, 5)
    result = refresh_step_reports(golden.golden_tables(spark), updates(spark, t102=AFTER), stored_rows(spark, gone), ReportScope.of([1, 2]))
    assert result.rows.count() == 0
    assert golden.rows(result.pairs) == {(D13, 1)}


def test_conflicting_counts_fail_only_in_changed_groups(spark):
    tables = golden.golden_tables(spark)
    conflict = spark.createDataFrame([(501, golden.ts("2021-11-13 03:30:00"), "box", 4)], schemas.ANSWER_TO_SHAPE)
    tables = SourceTables(**{**tables.views(), "answer_to_shape": tables.answer_to_shape.union(conflict)})
    stored, scope = stored_rows(spark, STALE, OTHER), ReportScope.of([1, 2])
    untouched = refresh_step_reports(tables, updates(spark, t101=AFTER), stored, scope)
    assert (*STALE, False) in golden.rows(untouched.rows)
    with pytest.raises(Exception, match="conflicting values"):
        refresh_step_reports(tables, updates(spark, t100=AFTER), stored, scope)


def test_nothing_stored_nothing_refreshed(spark):
    result = refresh_step_reports(golden.golden_tables(spark), updates(spark), stored_rows(spark), ReportScope.of([1, 2]))
    assert result.rows.count() == result.pairs.count() == 0


def test_outcomes_account_for_every_submission(spark):
    tables = golden.golden_tables(spark)
    out = report_reconciliation(tables, [1, 2])
    found = {(p, d, o): n for p, d, o, n in golden.rows(out)}
    assert sum(found.values()) == tables.submission.where("project_id in (1, 2)").count()
    assert found[1, D13, "no_task"] == 1
    assert found[1, D13, "task_out_of_scope"] == 1
    assert found[1, D13, "state_not_counted"] == 1
    assert found[1, D13, "other_round"] == 3
    assert found[1, D13, "step_out_of_scope"] == 1
    for step in (1, 2):
        counted = reports.counted_submissions(tables, ReportScope.of([1, 2]), [(D13, D14)], ordinals=[step]).count()
        assert counted == sum(n for (_, day, outcome), n in found.items() if day == D13 and outcome == f"step_{step}")


def test_request_outcomes(spark):
    tables = golden.golden_tables(spark)

    def asked(number, day, time):
        return (f"m{number}", time, "Date", (day, "1"))

    requests = spark.createDataFrame(
        [
            asked(1, "2021-11-13", BEFORE), asked(1, "2021-11-13", BEFORE), asked(2, "2021-11-14", AFTER),
            asked(3, "2021-11-12", AFTER), asked(4, "2021-11-01", AFTER), asked(5, "never", AFTER),
        ],
        schemas.PULL_REQUEST,
    )
    stored = stored_rows(spark, STALE, (1, "9", D14, "Z", None, 1, None))
    out = request_outcome_audit(requests, stored, tables, [1, 2])
    assert {(r.request_day, r.status) for r in out.collect()} == {
        (D13, "loaded"), (D14, "outdated"), (D12, "lost"), (dt.date(2021, 11, 1), "empty"),
    }


def test_version_history_of_a_row_that_returns(spark):
    loads = [dt.datetime(2021, 11, 20 + n) for n in range(4)]
    row, other = (1, "1", D13, "A", None, 2, None), (1, "1", D13, "B", None, 1, None)
    held = [(*row, loads[0]), (*row, loads[0]), (*row, loads[1]), (*other, loads[2]), (*row, loads[3])]
    out = report_version_history(spark.createDataFrame(held, schemas.STORED_STEP_REPORT))
    assert golden.rows(out) == {(*row, loads[0], loads[2]), (*other, loads[2], loads[3]), (*row, loads[3], None)}


def test_review_is_credited_to_the_latest_work_before_it(spark):
    # Submission 11 reviews task A after submission 1: box 6 and polygon 2 became box 5.
    out = review_credit(golden.golden_tables(spark), [1, 2])
    assert golden.rows(out) == {(11, 1, 1, D13, 0, 3)}


def test_backlog_of_a_range_starts_from_what_waited_before(spark):
    tables = golden.golden_tables(spark)
    whole = golden.rows(review_backlog(tables, [1, 2]))
    assert golden.rows(review_backlog(tables, [1, 2], D13, D14)) == {row for row in whole if row[1] == D13}
    assert review_backlog(tables, [1, 2], D14, D13).count() == review_backlog(tables, []).count() == 0


def test_landed_times_ignore_the_session_zone(spark, scratch):
    tables = golden.golden_tables(spark)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for number, name in enumerate(["UTC", "America/New_York"]):
            spark.conf.set("spark.sql.session.timeZone", name)
            # 05:30 and 06:30 UTC are both 01:30 in New York on this day.
            instants = spark.createDataFrame([(1, 1636263000), (1, 1636263000), (2, 1636266600), (3, None)], "id long, at long")
            zoned = instants.select("id", F.timestamp_seconds("at").alias("last_update_timestamp"))
            tasks = zoned.selectExpr("id", "1L project_id", "1 round", "'approved' state", "last_update_timestamp", "'x' extra")
            manifest = land_sources({**tables.views(), "task": tasks}, f"{scratch}/{number}")
            found = {tuple(r)[1:] for r in manifest.where("relation = 'task'").collect()}
            first, last = dt.datetime(2021, 11, 7, 5, 30), dt.datetime(2021, 11, 7, 6, 30)
            assert found == {(dt.date(2021, 11, 7), 3, first, last), (None, 1, None, None)}
            stored = spark.read.parquet(f"{scratch}/{number}/task.parquet")
            assert stored.schema == schemas.SNAPSHOT_SCHEMAS["task"] and stored.count() == 4
            assert manifest.where("relation = 'step'").first()["row_count"] == len(golden.STEPS)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_second_refresh_works_on_the_first_ones_tables(spark, data_dir, scratch):
    names = schemas.STEP_REPORT.fieldNames()
    first = jobs.changed_task_refresh(spark, f"{data_dir}/sf0.001", warehouse=scratch)
    again = jobs.changed_task_refresh(spark, f"{data_dir}/sf0.001", warehouse=scratch)
    assert sorted(map(repr, first.select(*names).collect())) == sorted(map(repr, again.select(*names).collect()))
    # Only tasks without an update time still count as changed.
    assert 0 < again.where("refreshed").count() < first.where("refreshed").count()
