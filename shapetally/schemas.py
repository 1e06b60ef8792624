"""Declared schemas of the source tables, the report and the control data."""

from __future__ import annotations

from pyspark.sql import types as T

SUBMISSION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("task_string_id", T.StringType()),
        T.StructField("step_id", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

TASK = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("state", T.StringType()),
    ]
)

STEP = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

ANSWER = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("submission_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("submission_date", T.TimestampNTZType()),
    ]
)

ANSWER_TO_SHAPE = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("submission_date", T.TimestampNTZType()),
        T.StructField("shape_name", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

# The five relations the report jobs read, by table name.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "submission": SUBMISSION,
    "task": TASK,
    "step": STEP,
    "answer": ANSWER,
    "answer_to_shape": ANSWER_TO_SHAPE,
}

# When each task last changed.
TASK_UPDATE = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("last_update_timestamp", T.TimestampNTZType())]
)

# The relations as a snapshot keeps them, and the time that dates their rows.
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    **SOURCE_SCHEMAS,
    "task": T.StructType([*TASK.fields, TASK_UPDATE["last_update_timestamp"]]),
}
SNAPSHOT_TIMES: dict[str, str] = {
    "submission": "timestamp",
    "task": "last_update_timestamp",
    "answer": "submission_date",
    "answer_to_shape": "submission_date",
}

# Captured report requests: a constant body and two text attributes.
PULL_REQUEST = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampNTZType()),
        T.StructField("data", T.StringType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("_date", T.StringType()),
                    T.StructField("step", T.StringType()),
                ]
            ),
        ),
    ]
)

# Backfill windows as people typed them.
BACKFILL_RANGE = T.StructType(
    [
        T.StructField("range_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]
)

CONTROL_SCHEMAS: dict[str, T.StructType] = {
    "pull_request": PULL_REQUEST,
    "backfill_range": BACKFILL_RANGE,
}

# The report: six columns, bound by name.
REPORT = T.StructType(
    [
        T.StructField("project_id", T.StringType()),
        T.StructField("submission_date", T.DateType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("shape_type", T.StringType()),
        T.StructField("last_submission_count", T.LongType()),
        T.StructField("last_submission_shape_count", T.LongType()),
    ]
)

REPORT_KEY = ["project_id", "submission_date", "task_id", "shape_type"]

# A stored report row carries the time it was loaded.
STORED_REPORT = T.StructType(
    REPORT.fields + [T.StructField("ingestion_timestamp", T.TimestampNTZType())]
)

# The backfill report adds the workflow step used to route rows.
STEP_REPORT = T.StructType([T.StructField("step", T.IntegerType())] + REPORT.fields)
STORED_STEP_REPORT = T.StructType(
    [T.StructField("step", T.IntegerType())] + STORED_REPORT.fields
)

# Report records sent as JSON text.
REPORT_RECORD = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("record", T.StringType())])

# One backfill calendar entry per window and day.
CALENDAR = T.StructType(
    [
        T.StructField("range_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)
