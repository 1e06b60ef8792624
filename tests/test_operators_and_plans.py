"""Operators in isolation, approximate counts, and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shapetally import jobs
from shapetally.functions.scalar import count_distinct_if
from shapetally.operators import aggregates, ordering
from shapetally.plans import progress, reports
from shapetally.sources.tables import load_sources


def test_fanout_safe_sum_counts_each_key_once(spark):
    rows = spark.createDataFrame(
        [("g", 1, 3), ("g", 1, 3), ("g", 2, 3), ("g", 3, None), ("h", 4, 0)],
        "grp string, key long, v long",
    )
    out = {r["grp"]: r["total"] for r in aggregates.fanout_safe_sum(rows, ["grp"], ["key"], "v").collect()}
    assert out == {"g": 6, "h": None}


def test_fanout_safe_sum_fails_on_conflict(spark):
    rows = spark.createDataFrame([("g", 1, 3), ("g", 1, 4)], "grp string, key long, v long")
    with pytest.raises(Exception, match="conflicting values"):
        aggregates.fanout_safe_sum(rows, ["grp"], ["key"], "v").collect()


def test_count_distinct_if(spark):
    rows = spark.createDataFrame(
        [("g", 1, True), ("g", 1, True), ("g", 2, False), ("h", 3, False)],
        "grp string, id long, ok boolean",
    )
    out = {
        r["grp"]: r["n"]
        for r in rows.groupBy("grp").agg(count_distinct_if("id", F.col("ok")).alias("n")).collect()
    }
    assert out == {"g": 1, "h": None}


def test_order_report_is_total(spark):
    rows = spark.createDataFrame(
        [
            ("2", dt.date(2021, 1, 1), "b", None, 1, None),
            ("1", dt.date(2021, 1, 1), "B", "box", 1, 3),
            ("1", dt.date(2021, 1, 1), "b", "box", None, 3),
            ("1", dt.date(2021, 1, 1), None, "box", 5, 3),
        ],
        "project_id string, submission_date date, task_id string, shape_type string, "
        "last_submission_count long, last_submission_shape_count long",
    )
    ordered = [(r["last_submission_count"], r["task_id"]) for r in ordering.order_report(rows).collect()]
    assert ordered == [(None, "b"), (5, None), (1, "B"), (1, "b")]
    top = ordering.top_rows(rows, 2).collect()
    assert [(r["rank"], r["last_submission_count"]) for r in top] == [(1, None), (2, 5)]


def test_load_row_count(spark):
    assert aggregates.load_row_count(spark.range(17)) == 17


def test_approximate_counts_within_bounds(spark, data_dir):
    tables = load_sources(spark, os.path.join(data_dir, "sf0.01"))
    approx = progress.approx_daily_submission_counts(tables, None, None, None)
    scope = reports.ReportScope.of(None)
    exact = (
        reports.counted_submissions(tables, scope, [(None, None)])
        .groupBy("project_id", "reporting_day")
        .agg(F.count_distinct("submission_id").alias("xs"), F.count_distinct("task_id").alias("xt"))
    )
    joined = approx.join(exact, ["project_id", "reporting_day"], "full_outer").collect()
    assert joined
    for row in joined:
        for got, want in ((row["submissions"], row["xs"]), (row["tasks"], row["xt"])):
            assert got is not None and want is not None
            limit = 1 if want < 20 else 0.05 * want
            assert abs(got - want) <= limit


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan_pushes_time_bounds_and_has_no_python(spark, data_dir):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.daily_step_report(spark, os.path.join(data_dir, "sf0.01")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    for column in ("timestamp", "submission_date"):
        assert f"GreaterThanOrEqual({column},2025-06-14T03:30)" in plan
        assert f"LessThan({column},2025-06-15T03:30)" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Expand"):
        assert bad not in plan, bad


WRITING_JOBS = {
    "daily_pull",
    "range_pull",
    "backfill_load",
    "dashboard_refresh",
    "request_stream_pull",
    "backfill_requests_publish",
    "submission_stream_intake",
    "live_submission_totals",
    "source_schema_check",
}
READ_ONLY_JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn)
    and getattr(fn, "__module__", "") == jobs.__name__
    and name not in WRITING_JOBS
    and not name.startswith("_")
    and name != "parse_request"
)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_have_no_python_or_cartesian_products(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_report_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.range_report(spark, os.path.join(data_dir, "sf0.01")))
    assert "last_update_timestamp" not in plan


def test_cluster_conf_sizes_partitions():
    from shapetally.session import cluster_conf

    big = cluster_conf(100 * 1024**4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert cluster_conf(1)["spark.sql.shuffle.partitions"] == "200"


def test_shared_references_merge_tasks(spark):
    from shapetally.plans import audits

    # Made-up submissions: reference "R" is carried by two tasks.
    subs = spark.createDataFrame(
        [
            (1, 1, 10, "R", 1, 1, dt.datetime(2021, 1, 1)),
            (2, 1, 11, "R", 1, 1, dt.datetime(2021, 1, 2)),
            (3, 1, 11, "R", 1, 1, dt.datetime(2021, 1, 3)),
            (4, 1, 12, "S", 1, 1, dt.datetime(2021, 1, 3)),
        ],
        "id long, project_id long, task_id long, task_string_id string, step_id long, round int, timestamp timestamp_ntz",
    )
    empty = spark.createDataFrame([], "a int")
    tables = reports.SourceTables(subs, empty, empty, empty, empty)
    rows = audits.shared_task_reference_audit(tables).collect()
    assert [(r["task_string_id"], r["tasks"], r["submissions"]) for r in rows] == [("R", 2, 3)]


def test_schema_check_reports_missing_tables_and_mismatches(spark, scratch):
    from shapetally.plans import audits

    # Made-up tables: submission stores round as text, task is absent.
    spark.createDataFrame([(1, "2")], "id long, round string").write.parquet(f"{scratch}/submission.parquet")
    for name in ("step", "answer", "answer_to_shape"):
        spark.createDataFrame([], audits.schemas.SOURCE_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    out = {(r["table_name"], r["column_name"]): r["status"] for r in audits.source_schema_check(spark, scratch).collect()}
    assert out[("submission", "id")] == "ok"
    assert out[("submission", "round")] == "mismatch"
    assert out[("submission", "timestamp")] == "missing"
    assert all(status == "missing" for (table, _), status in out.items() if table == "task")
    assert out[("step", "ordinal")] == "ok"


def test_scan_fails_on_a_missing_declared_column(spark, scratch):
    from shapetally import schemas
    from shapetally.sources.tables import table_scan

    # A made-up task table without its state column.
    spark.createDataFrame([(1, 7301, 2)], "id long, project_id long, round int").write.parquet(f"{scratch}/task.parquet")
    with pytest.raises(ValueError, match="state"):
        table_scan(spark, f"{scratch}/task.parquet", schemas.TASK)
