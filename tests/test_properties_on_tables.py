"""Properties of the reports over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shapetally.plans import reports
from shapetally.sources.tables import load_sources
from tests.sql_compare import canonical

PAIRS = [(dt.date(2025, 3, 1), 1), (dt.date(2025, 6, 14), 1), (dt.date(2025, 6, 15), 2), (dt.date(2025, 11, 30), 2)]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_sources(spark, os.path.join(data_dir, "sf0.01"))


def test_backfill_is_the_union_of_its_days(spark, tables):
    pairs = spark.createDataFrame(PAIRS, "day date, step int")
    together = canonical(tuple(r) for r in reports.backfill_report(tables, None, pairs).collect())
    apart = canonical(
        (step, *tuple(r))
        for day, step in PAIRS
        for r in reports.daily_step_report(tables, None, day, step).collect()
    )
    assert together == apart
    assert sum(together.values()) > 0


def test_session_time_zone_does_not_change_the_report(spark, tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = reports.range_report(tables, None, "2025-06-01", "2025-06-08")
            results.append(canonical(tuple(r) for r in out.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert sum(results[0].values()) > 0


def test_repeating_every_input_row_changes_nothing(spark, tables):
    doubled = reports.SourceTables(
        *(frame.unionAll(frame) for frame in tables.views().values())
    )
    pairs = spark.createDataFrame(PAIRS, "day date, step int")
    for build in (
        lambda t: reports.range_report(t, None, "2025-06-01", "2025-06-15"),
        lambda t: reports.backfill_report(t, None, pairs),
        lambda t: reports.project_day_summary(t, None, "2025-06-01", "2025-06-15"),
    ):
        once = canonical(tuple(r) for r in build(tables).collect())
        twice = canonical(tuple(r) for r in build(doubled).collect())
        assert once == twice
