"""The daily and range reports against a plain-Python statement of the rules.

Random small tables with colliding keys, repeated rows, NULLs in every column
and timestamps on the 03:30 edge; the Python version loops over every
combination, so it shares no code or plan with the Spark version.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from shapetally import schemas
from shapetally.plans import reports
from shapetally.sources.tables import SourceTables

STATES = ["completed", "in progress", "approved", "delivered", "rejected", "Completed ", None]
BASE = dt.datetime(2022, 3, 10, 3, 30)
OFFSET = dt.timedelta(minutes=210)


def _maybe(rng, value, p=0.1):
    return None if rng.random() < p else value


def make_tables(seed: int):
    rng = random.Random(seed)
    moments = [BASE + dt.timedelta(hours=h) for h in (-1, 0, 5, 23, 24, 30)] + [
        BASE - dt.timedelta(microseconds=1)
    ]
    tasks = [(t, _maybe(rng, rng.choice([1, 2, 3]), 0.05), _maybe(rng, rng.choice([1, 2]), 0.05), rng.choice(STATES)) for t in range(6)]
    steps = [(s, _maybe(rng, rng.choice([1, 2, 3]), 0.05), _maybe(rng, rng.choice([1, 2]), 0.05)) for s in range(5)]
    subs = []
    for i in range(150):
        subs.append(
            (
                i,
                _maybe(rng, rng.choice([1, 2, 3])),
                _maybe(rng, rng.randrange(7), 0.05),
                _maybe(rng, rng.choice(["A", "B", "b", "A "])),
                _maybe(rng, rng.randrange(6)),
                _maybe(rng, rng.choice([1, 2])),
                rng.choice(moments),
            )
        )
    answers, shapes = [], []
    for a in range(400):
        sub = rng.choice(subs)
        when = sub[6] if rng.random() < 0.85 else _maybe(rng, sub[6] + dt.timedelta(seconds=1), 0.5)
        row = (a, sub[0] if rng.random() < 0.95 else 999, _maybe(rng, rng.choice([1, 2, 3])), when)
        answers.append(row)
        if rng.random() < 0.1:
            answers.append(row)
        for _ in range(rng.randrange(3)):
            shape_time = when if rng.random() < 0.9 else BASE
            shape = (a, shape_time, _maybe(rng, rng.choice(["box", "line"])), _maybe(rng, rng.choice([0, 1, 5])))
            # One count per key, as the data promises for counted rows.
            if any(s[:3] == shape[:3] for s in shapes):
                continue
            shapes.append(shape)
            if rng.random() < 0.15:
                shapes.append(shape)
    return subs, tasks, steps, answers, shapes


def brute_report(subs, tasks, steps, answers, shapes, projects, first_day, last_day, ordinal=None):
    counted_states = {"acknowledged", "approved", "completed", "delivered", "in progress"}
    keyed = {}
    for sid, proj, task_id, ref, step_id, rnd, ts in subs:
        if proj not in projects:
            continue
        day = (ts - OFFSET).date()
        if not (first_day <= day <= last_day):
            continue
        if not any(t[0] == task_id and t[1] in projects and t[3] in counted_states and t[2] is not None and t[2] == rnd for t in tasks):
            continue
        if ordinal is not None and not any(s[0] == step_id and s[1] in projects and s[2] == ordinal for s in steps):
            continue
        group = (str(proj), day, ref)
        my_answers = [a for a in answers if a[1] == sid and a[2] in projects and a[3] == ts]
        if not my_answers:
            keyed[(group, None, sid, None)] = 0
        for a in my_answers:
            my_shapes = [s for s in shapes if s[0] == a[0] and s[1] == ts]
            if not my_shapes:
                keyed[(group, None, sid, a[0])] = 0
            for s in my_shapes:
                keyed[(group, s[2], sid, a[0])] = s[3] or 0
    subs_per, shapes_per = defaultdict(set), defaultdict(int)
    for (group, shape, sid, _), value in keyed.items():
        subs_per[group + (shape,)].add(sid)
        shapes_per[group + (shape,)] += value
    return {
        key + (len(subs_per[key]), shapes_per[key] or None)
        for key in subs_per
    }


def _tables(spark, subs, tasks, steps, answers, shapes):
    make = spark.createDataFrame
    return SourceTables(
        make(subs, schemas.SUBMISSION),
        make(tasks, schemas.TASK),
        make(steps, schemas.STEP),
        make(answers, schemas.ANSWER),
        make(shapes, schemas.ANSWER_TO_SHAPE),
    )


@pytest.mark.parametrize("seed", [1, 2, 4, 5, 7])
def test_random_tables(spark, seed):
    data = make_tables(seed)
    tables = _tables(spark, *data)
    day = dt.date(2022, 3, 10)
    for ordinal in (1, 2):
        got = {tuple(r) for r in reports.daily_step_report(tables, [1, 2], day, ordinal).collect()}
        assert got == brute_report(*data, {1, 2}, day, day, ordinal)
    got = {tuple(r) for r in reports.range_report(tables, [1, 3], "2022-03-09", "2022-03-12").collect()}
    assert got == brute_report(*data, {1, 3}, dt.date(2022, 3, 9), dt.date(2022, 3, 11))
    everything = {tuple(r) for r in reports.range_report(tables, None, None, None).collect()}
    assert everything == brute_report(*data, {1, 2, 3}, dt.date(2000, 1, 1), dt.date(2100, 1, 1))
