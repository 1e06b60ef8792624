"""Mixing and packing on rows made up for the tests."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shapetally.llm.mixing import mix_sources, permuted, source_targets
from shapetally.llm.packing import length_histogram, optimal_boundaries, pack_batches


def _shared(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight, moving excess over and over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    left = sum(sizes.values())
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in names)
        for s in names:
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 70, "d": 3, None: 900}, {"B": 5, "a": 0, "é": 1000}, {"x": 0}])
def test_targets_share_excess_by_weight(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(_shared(sizes))


def test_permutation(spark):
    for size in (1, 2, 7, 1000):
        frame = spark.range(size).select(permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3)).alias("p"))
        values = [r.p for r in frame.collect()]
        assert sorted(values) == list(range(size))
    assert values != sorted(values)


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([0, 1, 3, 40, 700]), rng.choice(["hot", "hot", "hot", "b", "c", None])) for i in range(400)]
    rows += [(500, None, "b"), (501, "only one", "tiny"), (7, "again", "c"), (7, "again", "c"), (None, "no id", "c"), (502, "x " * 9000, "b")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size int, target int")
    mixture = mix_sources(docs, block_words=32)
    got = mixture.documents.collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(got) == len(rows)
    assert target == pytest.approx(_shared(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    again = mix_sources(docs.repartition(3), block_words=32).documents
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert mix_sources(docs.limit(0)).documents.count() == 0


def _padding(histogram, boundaries):
    return sum(min(b for b in boundaries if b >= longest) * n - total for longest, n, total in histogram)


def test_boundaries_are_optimal():
    rng = random.Random(2)
    for _ in range(60):
        lengths = sorted(rng.sample(range(0, 60), rng.randint(1, 8)))
        histogram = [(length, n := rng.randint(1, 9), n * length) for length in lengths]
        buckets = rng.randint(1, 4)
        best = min(
            _padding(histogram, [*some, lengths[-1]])
            for some in itertools.combinations(lengths[:-1], min(buckets, len(lengths)) - 1)
        )
        got = optimal_boundaries(histogram, buckets)
        assert len(got) <= buckets and _padding(histogram, got) == best
    assert optimal_boundaries([], 4) == []


def test_batches_hold_their_budget(spark):
    rng = random.Random(4)
    rows = [(i % 900, rng.choice([0, 1, 5, 80, 90, 4000, 5001, 70_000])) for i in range(1000)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    got = pack_batches(docs, docs.n_tokens, buckets=4, batch_tokens=10_000).collect()
    assert len(got) == len(rows)
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.padded_tokens
        batches[r.batch].append(r)
    for members in batches.values():
        assert len({r.padded_tokens for r in members}) == 1
        assert sorted(r.place for r in members) == list(range(len(members)))
        assert len(members) == 1 or len(members) * max(members[0].padded_tokens, 1) <= 10_000
    assert pack_batches(docs.limit(0), docs.n_tokens).count() == 0
    assert sum(n for _, n, _ in length_histogram(docs.fillna(0))) == len(rows)
