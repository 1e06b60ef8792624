"""A small hand-checked fixture of the five source tables, made up for the tests.

Each row exercises one counting rule; the expected report rows were worked out
by hand from those rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shapetally import schemas
from shapetally.sources.tables import SourceTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SUBMISSIONS = [
    # id, project, task, task ref, step, round, timestamp
    (1, 1, 100, "A", 11, 2, ts("2021-11-13 03:30:00")),  # first instant of the day
    (2, 1, 100, "A", 11, 2, ts("2021-11-14 03:29:59.999999")),  # last instant
    (3, 1, 100, "A", 11, 1, ts("2021-11-13 12:00:00")),  # old round
    (4, 1, 100, "A", 11, 2, ts("2021-11-14 03:30:00")),  # next day
    (5, 1, 100, "A", 11, 2, ts("2021-11-13 03:29:59.999999")),  # previous day
    (6, 1, 101, "B", 11, 1, ts("2021-11-13 08:00:00")),  # answer out of scope
    (7, 1, 101, "B", 11, 1, ts("2021-11-13 09:00:00")),  # answer one second off
    (8, 1, 102, "C", 11, 1, ts("2021-11-13 10:00:00")),  # state not counted
    (9, 1, 103, "D", 11, 2, ts("2021-11-13 10:00:00")),  # task moved on
    (10, 1, 104, "E", 21, 1, ts("2021-11-13 11:00:00")),  # other in-scope project
    (11, 1, 100, "A", 12, 2, ts("2021-11-13 13:00:00")),  # step 2
    (12, 9, 105, "F", None, 1, ts("2021-11-13 14:00:00")),  # no step
    (13, 1, 106, "G", 11, None, ts("2021-11-13 15:00:00")),  # NULL round
    (14, 1, 999, "H", 11, 1, ts("2021-11-13 16:00:00")),  # no such task
    (15, 1, 105, "F", 11, 1, ts("2021-11-13 17:00:00")),  # task out of scope
    (16, 1, 101, "B", 91, 1, ts("2021-11-13 18:00:00")),  # step out of scope
    (17, 9, 101, "B", 11, 1, ts("2021-11-13 19:00:00")),  # submission out of scope
]

TASKS = [
    (100, 1, 2, "completed"),
    (101, 1, 1, "in progress"),
    (102, 1, 1, "rejected"),
    (103, 1, 3, "approved"),
    (104, 2, 1, "delivered"),
    (105, 9, 1, "acknowledged"),
    (106, 1, None, "completed"),
]

STEPS = [(11, 1, 1), (12, 1, 2), (21, 2, 1), (91, 9, 1)]

ANSWERS = [
    (501, 1, 1, ts("2021-11-13 03:30:00")),
    (501, 1, 1, ts("2021-11-13 03:30:00")),  # repeated row fans out the join
    (502, 1, 1, ts("2021-11-13 03:30:00")),
    (503, 2, 1, ts("2021-11-14 03:29:59.999999")),
    (504, 2, 1, ts("2021-11-14 03:29:59.999999")),  # no matching shape
    (505, 3, 1, ts("2021-11-13 12:00:00")),
    (506, 7, 1, ts("2021-11-13 09:00:01")),  # time mismatch
    (507, 10, 1, ts("2021-11-13 11:00:00")),
    (508, 11, 1, ts("2021-11-13 13:00:00")),
    (509, 12, 9, ts("2021-11-13 14:00:00")),
    (510, 6, 9, ts("2021-11-13 08:00:00")),  # project out of scope
]

SHAPES = [
    (501, ts("2021-11-13 03:30:00"), "box", 3),
    (501, ts("2021-11-13 03:30:00"), "polygon", 2),
    (502, ts("2021-11-13 03:30:00"), "box", 3),  # same value, other key: counts
    (503, ts("2021-11-14 03:29:59.999999"), "box", 4),
    (503, ts("2021-11-14 03:29:59.999999"), "box", 4),  # repeat counts once
    (504, ts("2021-11-13 20:00:00"), "box", 50),  # time mismatch
    (505, ts("2021-11-13 12:00:00"), "box", 100),  # old round
    (506, ts("2021-11-13 09:00:00"), "box", 7),  # its answer does not match
    (507, ts("2021-11-13 11:00:00"), "line", 0),  # zero becomes NULL
    (507, ts("2021-11-13 11:00:00"), "point", None),
    (508, ts("2021-11-13 13:00:00"), "box", 5),
    (509, ts("2021-11-13 14:00:00"), "box", 6),
    (510, ts("2021-11-13 08:00:00"), "box", 9),  # unreachable
]

D = dt.date

# (project_id, submission_date, task_id, shape_type, submissions, shapes)
EXPECTED_STEP1 = {
    ("1", D(2021, 11, 13), "A", "box", 2, 10),
    ("1", D(2021, 11, 13), "B", None, 2, None),
    ("1", D(2021, 11, 13), "A", None, 1, None),
    ("1", D(2021, 11, 13), "A", "polygon", 1, 2),
    ("1", D(2021, 11, 13), "E", "line", 1, None),
    ("1", D(2021, 11, 13), "E", "point", 1, None),
}
EXPECTED_STEP2 = {("1", D(2021, 11, 13), "A", "box", 1, 5)}
EXPECTED_RANGE = {("9", D(2021, 11, 13), "F", "box", 1, 6)}
EXPECTED_BACKFILL = {
    (1, "1", D(2021, 11, 12), "A", None, 1, None),
    (2, "1", D(2021, 11, 13), "A", "box", 1, 5),
}


def golden_tables(spark: SparkSession, submissions=None, tasks=None) -> SourceTables:
    make = spark.createDataFrame
    return SourceTables(
        submission=make(submissions or SUBMISSIONS, schemas.SUBMISSION),
        task=make(tasks or TASKS, schemas.TASK),
        step=make(STEPS, schemas.STEP),
        answer=make(ANSWERS, schemas.ANSWER),
        answer_to_shape=make(SHAPES, schemas.ANSWER_TO_SHAPE),
    )


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}
