"""Entry points: each takes a session and a folder of source tables.

A folder holds one Parquet table per relation (``submission.parquet``,
``task.parquet``, ...).  Parameters default to the whole of the data: every
project and, for range views, every reporting day.  The daily views default to
one example day and step; pass ``day``/``step`` to choose.

Jobs that load tables write under ``warehouse``; by default a fresh folder per
run under the cluster's shared folder (``spark.checkpoint.dir``).  Jobs that
read the source tables take ``day_partitions``, the DATE partition column of
each day-partitioned source table, so time windows prune partitions.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapetally import schemas
from shapetally.functions.scalar import timestamp_ntz_literal
from shapetally.operators.calendar import step_calendar as expand_calendar
from shapetally.operators.calendar import step_day_pairs
from shapetally.operators.filters import ingestion_stamp, wall_clock_now
from shapetally.plans import audits, measures, progress, refresh, reports, requests, reviews, stored
from shapetally.session import materialize, new_run_dir, path_exists
from shapetally.sinks.writers import append_load, insert_json_rows, overwrite_load, read_table, reset_table
from shapetally.sources.tables import load_control, load_sources, stream_table, table_path, table_scan
from shapetally.streaming import intake, live_totals
from shapetally.streaming import requests as request_stream

log = logging.getLogger("shapetally.jobs")

# Example parameters of the daily views.
DEFAULT_DAY = "2025-06-14"
DEFAULT_STEP = 1

REQUEST_DAY = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def parse_request(day_text: str, step_text: str) -> tuple[dt.date, int]:
    """Check a request's day and step text; raise ``ValueError`` if invalid."""
    if step_text not in ("1", "2"):
        raise ValueError(f"invalid step {step_text!r}: expected '1' or '2'")
    if day_text is None or not REQUEST_DAY.fullmatch(day_text):
        raise ValueError(f"invalid day {day_text!r}: expected year-month-day")
    year, month, day = (int(p) for p in day_text.split("-"))
    try:
        return dt.date(year, month, day), int(step_text)
    except ValueError as exc:
        raise ValueError(f"invalid day {day_text!r}: {exc}") from None


# ---------------------------------------------------------------- reports


def daily_step_report(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    day: str | dt.date = DEFAULT_DAY,
    step: int = DEFAULT_STEP,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per project, day, task and shape: current-round submissions of one step."""
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.daily_step_report(tables, project_ids, day, step)


def range_report(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """The same counts over reporting days [start, end) for all steps."""
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.range_report(tables, project_ids, start, end)


def step_pair_report(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Step 1 and step 2 daily reports side by side per project, day, task and shape."""
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.step_pair_report(tables, project_ids, start, end)


def step_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backfill windows expanded to one row per window and day."""
    return expand_calendar(load_control(spark, source_dir, "backfill_range"))


def _backfill_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return step_day_pairs(step_calendar(spark, source_dir))


def backfill_report(
    spark: SparkSession, source_dir: str, project_ids: Iterable[int] | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """The daily step report for every calendar (day, step), as one job."""
    pairs = _backfill_pairs(spark, source_dir)
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.backfill_report(tables, project_ids, pairs)


def backfill_row_counts(
    spark: SparkSession, source_dir: str, project_ids: Iterable[int] | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Report rows per calendar (day, step), zero included."""
    pairs = _backfill_pairs(spark, source_dir)
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.backfill_row_counts(tables, project_ids, pairs)


def top_report_rows(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    n: int = 5000,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """The first n range-report rows under the report order, ranked."""
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.top_report_rows(tables, project_ids, start, end, n)


def report_detail(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Each counted submission, answer and shape type beneath the range report."""
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.report_detail(tables, project_ids, start, end)


def project_day_summary(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per project, day and step ordinal: submissions, tasks and shapes."""
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.project_day_summary(tables, project_ids, start, end)


def shape_type_daily_totals(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per project, day and shape type across all tasks."""
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.shape_type_daily_totals(tables, project_ids, start, end)


def shape_key_fingerprint(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    day: str | dt.date = DEFAULT_DAY,
    step: int = DEFAULT_STEP,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Each counted shape key of a daily step report with its MD5 halves."""
    tables = load_sources(spark, source_dir, day_partitions)
    return reports.shape_key_fingerprint(tables, project_ids, day, step)


def approx_daily_submission_counts(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Approximate counted submissions and tasks per project and day."""
    tables = load_sources(spark, source_dir, day_partitions)
    return progress.approx_daily_submission_counts(tables, project_ids, start, end)


def fixed_point_shape_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per answer: count/8 summed once per shape key at six decimals."""
    return measures.fixed_point_shape_total(load_sources(spark, source_dir).answer_to_shape)


# ---------------------------------------------------------------- audits


def answer_timestamp_mismatch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers the exact-time join loses."""
    return audits.answer_timestamp_mismatch_audit(load_sources(spark, source_dir))


def shape_timestamp_mismatch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape rows no report can reach."""
    return audits.shape_timestamp_mismatch_audit(load_sources(spark, source_dir))


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between the tables that point at nothing."""
    return audits.orphan_reference_audit(load_sources(spark, source_dir))


def shape_count_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape keys with two or more different counts."""
    return audits.shape_count_conflicts(load_sources(spark, source_dir))


def repeated_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats per source table, over every column its files hold."""
    names = schemas.SOURCE_SCHEMAS
    return audits.repeated_row_counts({n: spark.read.parquet(table_path(source_dir, n)) for n in names})


def project_mismatch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submissions whose project differs from their task's or step's."""
    return audits.project_mismatch_audit(load_sources(spark, source_dir))


def shared_task_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task references shared by several tasks, which the reports merge."""
    return audits.shared_task_reference_audit(load_sources(spark, source_dir))


def report_reconciliation(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per project and day: which report counts the submissions, or why none does."""
    tables = load_sources(spark, source_dir, day_partitions)
    return audits.report_reconciliation(tables, project_ids, start, end)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared source columns and types against the stored tables."""
    return audits.source_schema_check(spark, source_dir)


# ---------------------------------------------------------------- progress


def task_round_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task and round: submissions, first and last time, current or not."""
    return progress.task_round_progress(load_sources(spark, source_dir))


def tasks_without_current_submission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted tasks whose current round has no submission yet."""
    return progress.tasks_without_current_submission(load_sources(spark, source_dir))


def step_handoff_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task and round: time from the first step-1 to the first step-2 submission."""
    return progress.step_handoff_lag(load_sources(spark, source_dir))


def review_backlog(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Per project and day: tasks that wait for review, joined and left the queue."""
    return reviews.review_backlog(load_sources(spark, source_dir), project_ids, start, end)


def review_credit(spark: SparkSession, source_dir: str, project_ids: Iterable[int] | None = None) -> DataFrame:
    """Per review: the submission it looked at and the shapes it added and removed."""
    return reviews.review_credit(load_sources(spark, source_dir), project_ids)


# ---------------------------------------------------------------- requests


def request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each captured request's day and step, or why it is rejected."""
    return requests.request_validation(load_control(spark, source_dir, "pull_request"))


def request_queue_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and when each valid (day, step) was requested."""
    return requests.request_queue_state(load_control(spark, source_dir, "pull_request"))


def request_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per valid request: days between the requested day and its publication."""
    return requests.request_lateness(load_control(spark, source_dir, "pull_request"))


def _stored_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_scan(spark, table_path(source_dir, "stored_step_report"), schemas.STORED_STEP_REPORT)


def request_outcome_audit(
    spark: SparkSession, source_dir: str, project_ids: Iterable[int] | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per requested day and step: whether its report was loaded since, is outdated, lost or empty."""
    return stored.request_outcome_audit(
        load_control(spark, source_dir, "pull_request"), _stored_reports(spark, source_dir),
        load_sources(spark, source_dir, day_partitions), project_ids,
    )


def report_drift_check(
    spark: SparkSession, source_dir: str, project_ids: Iterable[int] | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stored report rows whose counts differ from the same days computed now."""
    sources = load_sources(spark, source_dir, day_partitions)
    return stored.stored_report_drift(_stored_reports(spark, source_dir), sources, project_ids)


def latest_ingested_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of each step and day's latest load."""
    return stored.latest_loads(_stored_reports(spark, source_dir), extra_keys=["step"])


def report_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each stored report row held."""
    return stored.report_version_history(_stored_reports(spark, source_dir))


# ---------------------------------------------------------------- loads


def _warehouse(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse.rstrip("/") if warehouse else new_run_dir(spark, label)


def daily_pull(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    day_text: str = DEFAULT_DAY,
    step_text: str = str(DEFAULT_STEP),
    warehouse: str | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Serve one request: append the stamped daily report to its step's table.

    A bad day or step fails before anything is written.  Appending keeps
    earlier rows, so the same request twice stores its rows twice.  Returns
    the rows this run appended, read back from the table.
    """
    day, step = parse_request(day_text, step_text)
    root = _warehouse(spark, warehouse, "daily-pull")
    target = request_stream.StepTables(root).step_table(step)
    tables = load_sources(spark, source_dir, day_partitions)
    report = reports.daily_step_report(tables, project_ids, day, step)
    now = wall_clock_now()
    result = append_load(
        ingestion_stamp(report, now=now),
        target,
        schemas.STORED_REPORT,
        partition_by=["submission_date"],
    )
    if result.skipped:
        log.info("daily pull %s step %s: no rows, nothing written", day, step)
        return spark.createDataFrame([], schemas.STORED_REPORT)
    log.info("daily pull %s step %s: %d rows loaded", day, step, result.rows)
    stored = read_table(spark, target, schemas.STORED_REPORT)
    # The day is the table's partition column, so only that day's files are read.
    this_run = (F.col("submission_date") == F.lit(day)) & (
        F.col("ingestion_timestamp") == timestamp_ntz_literal(now)
    )
    return stored.where(this_run).select(*schemas.STORED_REPORT.fieldNames())


def range_pull(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    warehouse: str | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recompute the range report and replace the stored range table with it.

    An empty report leaves the stored table as it was.  Returns the rows
    written (empty when skipped).
    """
    root = _warehouse(spark, warehouse, "range-pull")
    target = f"{root}/range_report"
    tables = load_sources(spark, source_dir, day_partitions)
    report = ingestion_stamp(reports.range_report(tables, project_ids, start, end))
    result = overwrite_load(report, target, schemas.STORED_REPORT)
    if result.skipped:
        log.info("range pull: no rows, stored table left unchanged")
        return spark.createDataFrame([], schemas.STORED_REPORT)
    log.info("range pull: %d rows loaded", result.rows)
    return read_table(spark, target, schemas.STORED_REPORT)


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    warehouse: str | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Refresh the range report, shape-type totals and project-day summary.

    All three come from one pass over the sources and each replaces its own
    table under ``warehouse`` (an empty view leaves its table as it was).
    Returns one row per view with the rows written.
    """
    root = _warehouse(spark, warehouse, "dashboard")
    tables = load_sources(spark, source_dir, day_partitions)
    written = []
    for name, view in reports.dashboard_views(tables, project_ids, start, end).items():
        result = overwrite_load(view, f"{root}/{name}", view.schema)
        log.info("dashboard %s: %d rows loaded", name, result.rows)
        written.append((name, result.rows))
    return spark.createDataFrame(written, "view string, rows bigint")


def backfill_load(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    warehouse: str | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the backfill report, replacing each calendar day whole.

    Step 1 rows go to the step 1 table and step 2 rows to the step 2 table;
    calendar days that now have no rows are cleared and other days are left
    alone, so a rerun gives the same stored rows.  Returns the stored rows of
    the calendar days after the load.
    """
    root = _warehouse(spark, warehouse, "backfill-load")
    tables = request_stream.StepTables(root)
    pairs = materialize(_backfill_pairs(spark, source_dir))
    report = reports.backfill_report(load_sources(spark, source_dir, day_partitions), project_ids, pairs)
    rows = request_stream.load_step_days(report, pairs, tables)
    log.info("backfill load: %d rows loaded", rows)
    return request_stream.stored_step_days(spark, tables, pairs)


def report_json_insert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Insert the report records sent as JSON text; return those that fail, with the reason.

    ``target`` must be an existing report table.  By default a new, empty one is made.
    """
    records = table_scan(spark, table_path(source_dir, "report_record"), schemas.REPORT_RECORD)
    if target is None:
        target = f"{new_run_dir(spark, 'json-insert')}/report"
        reset_table(spark, target, schemas.STORED_REPORT)
    failed, result = insert_json_rows(records, target, schemas.STORED_REPORT, "record", skip_invalid=True)
    log.info("json insert: %d rows loaded", result.rows)
    return failed


def changed_task_refresh(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    warehouse: str | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute again only what changed tasks can affect in the stored step reports.

    Works on the step tables under ``warehouse``; where there are none yet they
    start with the loads kept in ``stored_step_report``.  Days with a changed
    group are replaced whole, under the time this run began, so the next run
    looks only at later changes; all other days stay as they are.  Name the
    projects the tables are kept for: rows of others leave the replaced days.
    Returns the up-to-date report rows, with whether they were computed again.
    """
    began = wall_clock_now()
    tables = request_stream.StepTables(_warehouse(spark, warehouse, "refresh"))
    steps = {step: tables.step_table(step) for step in reports.STEPS}
    if not any(path_exists(spark, table) for table in steps.values()):
        earlier = _stored_reports(spark, source_dir)
        for step, table in steps.items():
            append_load(earlier.where(F.col("step") == step).drop("step"), table, schemas.STORED_REPORT, ["submission_date"])
    updates = table_scan(spark, table_path(source_dir, "task"), schemas.TASK_UPDATE)
    result = refresh.refresh_step_reports(
        load_sources(spark, source_dir, day_partitions), updates,
        request_stream.stored_step_reports(spark, tables), reports.ReportScope.of(project_ids),
    )
    whole = result.rows.drop("refreshed").join(
        result.pairs.withColumnRenamed("day", "submission_date"), ["submission_date", "step"], "left_semi"
    )
    rows = request_stream.load_step_days(whole, result.pairs, tables, now=began)
    log.info("refresh: %d rows in the replaced days", rows)
    return result.rows


def request_stream_pull(
    spark: SparkSession,
    source_dir: str,
    project_ids: Iterable[int] | None = None,
    warehouse: str | None = None,
    day_partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Serve the captured requests as a stream; return the served reports.

    Runs the stream until every available request is processed, then returns
    the stored rows of each accepted (day, step) with a ``step`` column.
    Rejected requests are kept aside with their reason under the warehouse.
    """
    root = _warehouse(spark, warehouse, "request-stream")
    tables = request_stream.StepTables(root)
    stream = stream_table(spark, source_dir, "pull_request", schemas.PULL_REQUEST)
    query = request_stream.serve_requests(
        stream, load_sources(spark, source_dir, day_partitions), tables, f"{root}/_checkpoint", project_ids
    )
    query.awaitTermination()
    return request_stream.served_reports(spark, tables)


def backfill_requests_publish(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write one request record per calendar row; return their attributes."""
    location = target or f"{new_run_dir(spark, 'requests')}/requests"
    return request_stream.emit_requests(step_calendar(spark, source_dir), location)


def submission_stream_intake(
    spark: SparkSession, source_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the submissions into a store by reporting day, each id once."""
    root = store.rstrip("/") if store else f"{new_run_dir(spark, 'intake')}/submissions"
    stream = stream_table(spark, source_dir, "submission", schemas.SUBMISSION)
    query = intake.intake_submissions(stream, root, f"{root}_checkpoint")
    query.awaitTermination()
    return intake.stored_submissions(spark, root)


def live_submission_totals(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Answers and shapes of every submission, from streams of the three tables in any order."""
    root = store.rstrip("/") if store else new_run_dir(spark, "live-totals")
    names = ("submission", "answer", "answer_to_shape")
    streams = [stream_table(spark, source_dir, name, schemas.SOURCE_SCHEMAS[name]) for name in names]
    live_totals.keep_live_totals(live_totals.arriving_rows(*streams), root).awaitTermination()
    return live_totals.live_totals(spark, root)

