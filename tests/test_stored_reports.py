"""Views over stored report tables: latest loads and drift."""

from __future__ import annotations

import datetime as dt

from shapetally import schemas
from shapetally.plans.stored import latest_loads, report_drift

D1, D2 = dt.date(2021, 11, 13), dt.date(2021, 11, 14)
T1, T2 = dt.datetime(2021, 11, 14, 6), dt.datetime(2021, 11, 15, 6)


def test_latest_load_per_day(spark):
    # Made-up stored report rows from two loads.
    stored = spark.createDataFrame(
        [
            ("1", D1, "A", "box", 2, 10, T1),
            ("1", D1, "A", None, 1, None, T1),
            ("1", D1, "A", "box", 3, 12, T2),  # reloaded later: only this load counts
            ("1", D2, "B", None, 1, None, T1),
        ],
        schemas.STORED_REPORT,
    )
    got = {(r["submission_date"], r["task_id"], r["last_submission_count"]) for r in latest_loads(stored).collect()}
    assert got == {(D1, "A", 3), (D2, "B", 1)}


def test_drift_statuses(spark):
    # Made-up stored and freshly computed report rows.
    stored = spark.createDataFrame(
        [
            ("1", D1, "A", "box", 2, 10),
            ("1", D1, "A", None, 1, None),
            ("1", D1, "B", None, 1, None),
        ],
        schemas.REPORT,
    )
    fresh = spark.createDataFrame(
        [
            ("1", D1, "A", "box", 1, 5),  # changed
            ("1", D1, "A", None, 1, None),  # same: not listed
            ("1", D1, "C", "point", 1, None),  # added
        ],
        schemas.REPORT,
    )
    got = {(r["task_id"], r["shape_type"], r["status"]) for r in report_drift(stored, fresh).collect()}
    assert got == {("A", "box", "changed"), ("B", None, "removed"), ("C", "point", "added")}
