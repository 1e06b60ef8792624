"""Checks of captured report requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapetally.functions.scalar import parse_day

VALID_STEPS = ("1", "2")


def _attribute(df: DataFrame, name: str) -> Column:
    """An attribute of the request, whether attributes is a struct or a map."""
    kind = df.schema["attributes"].dataType
    if isinstance(kind, T.MapType):
        return F.try_element_at(F.col("attributes"), F.lit(name))
    return F.col("attributes").getField(name)


def validate_requests(requests: DataFrame, steps=VALID_STEPS) -> DataFrame:
    """Add ``request_day``, ``step`` and the rejection ``reason`` (NULL if valid).

    Reasons, in order: ``no_attributes`` (none given, or both NULL),
    ``missing_attribute`` (exactly one NULL), ``invalid_step`` (not exactly
    one of ``steps``), ``invalid_date`` (not a real ``yyyy-M-d`` date with
    nothing else).  Empty text is present but invalid.
    """
    day_text = _attribute(requests, "_date")
    step_text = _attribute(requests, "step")
    parsed_day = parse_day(day_text)
    reason = (
        F.when(
            F.col("attributes").isNull() | (day_text.isNull() & step_text.isNull()),
            F.lit("no_attributes"),
        )
        .when(day_text.isNull() | step_text.isNull(), F.lit("missing_attribute"))
        .when(~step_text.isin(list(steps)), F.lit("invalid_step"))
        .when(parsed_day.isNull(), F.lit("invalid_date"))
    )
    with_reason = requests.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return with_reason.withColumn(
        "request_day", F.when(valid, parsed_day)
    ).withColumn("step", F.when(valid, step_text.cast("int")))


def request_validation(requests: DataFrame) -> DataFrame:
    """One row per distinct message: its day and step, or why it is rejected."""
    checked = validate_requests(requests.dropDuplicates(["message_id"]))
    return checked.select(
        "message_id", "publish_time", "request_day", F.col("step").cast("int"), "reason"
    )


def request_queue_state(requests: DataFrame) -> DataFrame:
    """Per valid (day, step): distinct messages, deliveries and publish times."""
    valid = validate_requests(requests).where(F.col("reason").isNull())
    return valid.groupBy("request_day", "step").agg(
        F.count_distinct("message_id").cast("long").alias("messages"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    ).select(
        "request_day",
        F.col("step").cast("int").alias("step"),
        "messages",
        "deliveries",
        "first_publish",
        "last_publish",
    )


def request_lateness(requests: DataFrame) -> DataFrame:
    """Per valid request: how many days after its requested day it was published.

    A daily trigger published the morning after its day shows 1; redelivered
    copies count once.  Late triggers (and backfill requests for old days)
    show how far back recomputation must reach.
    """
    checked = validate_requests(requests.dropDuplicates(["message_id"]))
    valid = checked.where(F.col("reason").isNull())
    return valid.select(
        "message_id",
        "request_day",
        F.col("step").cast("int").alias("step"),
        "publish_time",
        F.datediff(F.to_date("publish_time"), F.col("request_day")).cast("int").alias("days_late"),
    )
