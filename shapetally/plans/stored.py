"""Views over stored (loaded) report tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapetally import schemas
from shapetally.functions.scalar import wall_clock_in_utc
from shapetally.operators.filters import INGESTION_TIME_ZONE, in_projects
from shapetally.plans.reports import backfill_report, backfill_row_counts
from shapetally.plans.requests import request_queue_state
from shapetally.sources.tables import SourceTables

MEASURES = ["last_submission_count", "last_submission_shape_count"]


def latest_loads(
    stored: DataFrame,
    day_col: str = "submission_date",
    stamp_col: str = "ingestion_timestamp",
    extra_keys: Iterable[str] = (),
) -> DataFrame:
    """Keep only the rows of each day's latest load of an append-only table.

    The latest stamp per day is a tiny aggregate (one row per day), joined
    back with a semi join, so no day's rows are ever gathered into one task.
    """
    keys = [*extra_keys, day_col]
    latest = stored.groupBy(*keys).agg(F.max(stamp_col).alias("_latest"))
    cond = [stored[k].eqNullSafe(latest[k]) for k in keys] + [
        stored[stamp_col] == latest["_latest"]
    ]
    return stored.join(latest, cond, "left_semi")


def load_times(stored: DataFrame) -> DataFrame:
    """When each (step, submission_date) was last loaded, in UTC, whichever project's rows it holds."""
    return stored.groupBy("step", "submission_date").agg(
        wall_clock_in_utc(F.max("ingestion_timestamp"), INGESTION_TIME_ZONE).alias("loaded")
    )


def request_outcome_audit(
    requests: DataFrame, stored: DataFrame, sources: SourceTables, project_ids: Iterable[int] | None = None
) -> DataFrame:
    """What became of each requested (day, step).

    ``status`` is ``loaded`` when the latest load is not older than the latest
    request, ``outdated`` when it is, ``lost`` when nothing is stored although
    the day has report rows now, and ``empty`` when it has none either, since
    an empty report stores nothing.
    """
    asked = request_queue_state(requests).select("request_day", "step", "last_publish")
    pairs = asked.select(F.col("request_day").alias("day"), "step")
    counts = backfill_row_counts(sources, project_ids, pairs).select(
        F.col("day").alias("request_day"), "step", F.col("row_count").alias("report_rows")
    )
    loads = load_times(stored).select(F.col("submission_date").alias("request_day"), "step", F.col("loaded").alias("last_load"))
    status = (
        F.when(F.col("last_load") >= F.col("last_publish"), "loaded")
        .when(F.col("last_load").isNotNull(), "outdated")
        .when(F.col("report_rows") > 0, "lost")
        .otherwise("empty")
    )
    key = ["request_day", "step"]
    return asked.join(counts, key).join(loads, key, "left").select(
        *key, "last_publish", "last_load", "report_rows", status.alias("status")
    )


def report_version_history(stored: DataFrame) -> DataFrame:
    """When each report row held, from the loads of append-only step tables.

    One row per report row and unbroken run of loads that hold it: ``valid_from``
    is the first of them and ``valid_to`` the next load of that step and day,
    NULL while the row still holds.  So a day's report as of any time is the
    rows whose interval covers it.
    """
    day, row = ["step", "submission_date"], schemas.STEP_REPORT.fieldNames()
    in_order = Window.partitionBy(*day).orderBy("ingestion_timestamp")
    loads = stored.select(*day, "ingestion_timestamp").distinct().select(
        *day, "ingestion_timestamp",
        F.row_number().over(in_order).alias("_load"), F.lead("ingestion_timestamp").over(in_order).alias("_next"),
    )
    held = stored.select(*row, "ingestion_timestamp").distinct().join(loads, [*day, "ingestion_timestamp"])
    # Consecutive loads that hold a row keep the same distance to its own numbering.
    run = F.col("_load") - F.row_number().over(Window.partitionBy(*row).orderBy("_load"))
    return held.withColumn("_run", run).groupBy(*row, "_run").agg(
        F.min("ingestion_timestamp").alias("valid_from"), F.max_by("_next", "_load").alias("valid_to")
    ).drop("_run")


def report_drift(
    stored: DataFrame, fresh: DataFrame, keys: Iterable[str] = schemas.REPORT_KEY
) -> DataFrame:
    """Rows whose stored and freshly computed counts differ.

    ``status`` is ``added`` (only fresh), ``removed`` (only stored) or
    ``changed``.  Keys match with NULLs equal (a NULL shape is a group).
    """
    keys = list(keys)
    left = stored.select(*keys, *[F.col(m).alias(f"stored_{m}") for m in MEASURES]).withColumn(
        "_in_stored", F.lit(True)
    )
    right = fresh.select(
        *[F.col(k).alias(f"_f_{k}") for k in keys],
        *[F.col(m).alias(f"fresh_{m}") for m in MEASURES],
    ).withColumn("_in_fresh", F.lit(True))
    joined = left.join(
        right, [left[k].eqNullSafe(right[f"_f_{k}"]) for k in keys], "full_outer"
    )
    status = (
        F.when(F.col("_in_stored").isNull(), F.lit("added"))
        .when(F.col("_in_fresh").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"stored_{m}").eqNullSafe(F.col(f"fresh_{m}"))
    differs = F.col("_in_stored").isNull() | F.col("_in_fresh").isNull() | ~same
    return joined.where(differs).select(
        *[F.coalesce(F.col(k), F.col(f"_f_{k}")).alias(k) for k in keys],
        *[f"stored_{m}" for m in MEASURES],
        *[f"fresh_{m}" for m in MEASURES],
        status.alias("status"),
    )


def stored_report_drift(
    stored: DataFrame,
    sources: SourceTables,
    project_ids: Iterable[int] | None = None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Drift of the stored step reports against a fresh computation.

    The latest load of every stored (step, day) is compared with the step
    report of that day computed now (one backfill-style job for all days),
    since rounds and states keep changing.  A day loaded without rows leaves no
    trace; name the loaded (day, step) pairs in ``loaded`` to have such days
    compared too.
    """
    latest = latest_loads(stored, extra_keys=["step"]).where(in_projects(F.col("project_id").cast("long"), project_ids))
    pairs = stored.select(F.col("submission_date").alias("day"), "step").distinct()
    if loaded is not None:
        pairs = pairs.union(loaded.select("day", "step")).distinct()
    fresh = backfill_report(sources, project_ids, pairs)
    return report_drift(latest.select(*schemas.STEP_REPORT.fieldNames()).distinct(), fresh, ["step", *schemas.REPORT_KEY])
