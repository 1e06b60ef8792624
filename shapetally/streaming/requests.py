"""Report requests as a stream.

Requests carry no data, only a (day, step) to compute.  Each micro-batch is
validated, its rejects are kept aside with their reason, and the distinct
valid (day, step) pairs are computed together as one backfill-style job and
written with a per-day replacement.  Because a day is replaced whole, a batch
replayed after a failure, a redelivered message or a late request leaves the
same stored rows: the stream is at-least-once, the tables exactly-once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapetally import schemas
from shapetally.functions.scalar import format_day, timestamp_ntz_literal, utc_wall_clock
from shapetally.operators.filters import ingestion_stamp
from shapetally.plans.reports import STEPS, ReportScope, backfill_report
from shapetally.plans.requests import validate_requests
from shapetally.session import materialize
from shapetally.sinks.writers import enforce_schema, read_table, replace_days, stored_days
from shapetally.sources.tables import SourceTables


@dataclass(frozen=True)
class StepTables:
    """Where the per-step report tables and the request logs live."""

    root: str

    def step_table(self, step: int) -> str:
        return f"{self.root}/step_{int(step)}_report"

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted_requests"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected_requests"


# Request logs, one partition per micro-batch.
ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampNTZType()),
        T.StructField("request_day", T.DateType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def log_batch(frame: DataFrame, target: str, schema: T.StructType, batch_id: int) -> None:
    """Store a micro-batch's log rows as that batch's own partition.

    The partition is overwritten, not appended to, so a batch replayed after
    a failure leaves one copy of its rows.
    """
    rows = enforce_schema(frame.withColumn("batch_id", F.lit(int(batch_id))), schema)
    if rows.isEmpty():
        return
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(target)
    )


def load_step_days(
    report: DataFrame,
    pairs: DataFrame,
    tables: StepTables,
    steps: Iterable[int] = (1, 2),
    now: dt.datetime | None = None,
) -> int:
    """Replace each (day, step) of ``pairs`` in that step's table; return rows written.

    ``now`` is the load time to stamp, by default the current one.

    The report is computed once and stored with ``checkpoint()``; each step's
    load then reads its share of the stored rows.
    """
    stamped = materialize(enforce_schema(ingestion_stamp(report, now=now), schemas.STORED_STEP_REPORT))
    written = 0
    for step in steps:
        rows = stamped.where(F.col("step") == F.lit(int(step))).drop("step")
        days = pairs.where(F.col("step") == F.lit(int(step))).select("day")
        result = replace_days(
            rows, tables.step_table(step), days, schemas.STORED_REPORT, stored_input=True
        )
        written += result.rows
    return written


def serve_requests(
    requests: DataFrame,
    sources: SourceTables,
    tables: StepTables,
    checkpoint: str,
    project_ids: Iterable[int] | None = None,
    trigger_available_now: bool = True,
):
    """Start the stream that keeps the step tables current for each request.

    ``requests`` is a streaming DataFrame of captured requests.  Returns the
    started query.
    """
    scope = ReportScope.of(project_ids)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = materialize(validate_requests(batch.dropDuplicates(["message_id"])))
        rejected = checked.where(F.col("reason").isNotNull()).select(
            "message_id", "publish_time", "reason", F.to_json("attributes").alias("attributes")
        )
        log_batch(rejected, tables.rejected, REJECTED_SCHEMA, batch_id)
        accepted = checked.where(F.col("reason").isNull()).select(
            "message_id", "publish_time", "request_day", "step"
        )
        pairs = accepted.select(F.col("request_day").alias("day"), "step").distinct()
        if pairs.isEmpty():
            return
        report = backfill_report(sources, scope.project_ids, pairs, scope)
        load_step_days(report, pairs, tables)
        # Logged last: a batch that failed before this point is replayed whole.
        log_batch(accepted, tables.accepted, ACCEPTED_SCHEMA, batch_id)

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def stored_step_days(spark, tables: StepTables, pairs: DataFrame) -> DataFrame:
    """The stored rows of the given (day, step) pairs, with a ``step`` column.

    Days that the table holds become literal partition filters, so only their
    files are read.
    """
    parts = []
    for step in STEPS:
        days = stored_days(spark, tables.step_table(step), pairs.where(F.col("step") == step))
        stored = read_table(spark, tables.step_table(step), schemas.STORED_REPORT)
        parts.append(
            stored.where(F.col("submission_date").isin(days)).select(
                F.lit(step).cast("int").alias("step"), *schemas.STORED_REPORT.fieldNames()
            )
        )
    return parts[0].unionByName(parts[1])


def stored_step_reports(spark, tables: StepTables) -> DataFrame:
    """Every load that both step tables hold, with a ``step`` column."""
    first, second = (
        read_table(spark, tables.step_table(step), schemas.STORED_REPORT).select(
            F.lit(step).cast("int").alias("step"), *schemas.STORED_REPORT.fieldNames()
        )
        for step in STEPS
    )
    return first.unionByName(second)


def served_reports(spark, tables: StepTables) -> DataFrame:
    """The stored report rows of every accepted (day, step), with ``step``."""
    accepted = read_table(spark, tables.accepted, ACCEPTED_SCHEMA).select(
        F.col("request_day").alias("day"), "step"
    )
    return stored_step_days(spark, tables, accepted).drop("ingestion_timestamp")


def emit_requests(calendar: DataFrame, target: str, published: dt.datetime | None = None) -> DataFrame:
    """Write one request record per calendar row, as JSON lines.

    Each record has a fresh ``message_id``, the ``publish_time`` of this run
    (UTC wall clock), the constant body ``Date`` and the text attributes
    ``_date`` (``yyyy-MM-dd``) and ``step`` -- the shape the request stream
    reads, so published requests can be served directly.  Returns the written
    attributes, read back from the files.
    """
    stamp = published or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # JSON keeps timestamps to the millisecond; the stamp must survive the trip.
    stamp = stamp.replace(microsecond=stamp.microsecond // 1000 * 1000)
    records = calendar.select(
        F.expr("uuid()").alias("message_id"),
        timestamp_ntz_literal(stamp).alias("publish_time"),
        F.lit("Date").alias("data"),
        F.struct(
            format_day("day").alias("_date"), F.col("step").cast("string").alias("step")
        ).alias("attributes"),
    )
    records.write.mode("append").json(target)
    spark = calendar.sparkSession
    written = spark.read.schema(schemas.PULL_REQUEST).json(target)
    return written.where(F.col("publish_time") == timestamp_ntz_literal(stamp)).select(
        "attributes._date", "attributes.step"
    )


def _header(name: str) -> F.Column:
    """The text of the first header called ``name``; NULL when absent."""
    matches = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matches, F.lit(1))["value"].cast("string")


def requests_from_messages(messages: DataFrame) -> DataFrame:
    """Captured requests from message-queue records.

    ``messages`` has the columns a Kafka source delivers: ``key`` (binary, the
    message id), ``value`` (binary body), ``timestamp`` (publish instant) and
    ``headers`` (array of key/binary-value pairs carrying the attributes).
    Publish instants become UTC wall-clock values; a record without headers
    has no attributes and a missing header a NULL attribute, so validation
    reports both.
    """
    has_headers = F.size(F.coalesce(F.col("headers"), F.array())) > 0
    return messages.select(
        F.col("key").cast("string").alias("message_id"),
        utc_wall_clock("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("data"),
        F.when(
            has_headers, F.struct(_header("_date").alias("_date"), _header("step").alias("step"))
        ).alias("attributes"),
    )
