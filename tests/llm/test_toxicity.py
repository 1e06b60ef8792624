"""Toxicity scores: exact search against brute force, accuracy on held-out rows.

All texts are made up for the tests; "grumble" words stand for toxic ones.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from shapetally.llm import jobs, toxicity
from shapetally.llm.tables import in_slices
from shapetally.llm.toxicity import toxicity_scores

BAD = ["grumblest", "grumbling", "grumbles", "snarkify"]


def _texts(rng, count):
    rows = []
    for i in range(count):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(0, 60))]
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * rng.randint(1, 3)):
            words.insert(rng.randint(0, len(words)), rng.choice(BAD))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_search_is_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "_FREQUENT", 60)  # so all three kinds of terms occur
    monkeypatch.setattr(toxicity, "_COMMON_SHARE", 0.2)
    rng = np.random.default_rng(0)
    weights, chances = rng.random(40) + 0.5, np.linspace(0.02, 0.3, 40)
    draw = lambda: np.flatnonzero(rng.random(40) < chances)
    vectors = [(terms := draw(), rng.integers(1, 5, len(terms))) for _ in range(700)]
    index = toxicity.ExampleIndex.build(
        np.arange(700), rng.random(700) < 0.5, [len(t) for t, _ in vectors], *map(np.concatenate, zip(*vectors)), weights
    )
    assert len(index.highest) and len(index.common) and len(index.highest) + len(index.common) < 40
    dense = np.zeros((len(index.ids), 40))
    for place, n in enumerate(index.ids):
        terms, counts = vectors[n]
        dense[place, terms] = index.unit(terms, counts)
    for _ in range(100):
        if not len(terms := draw()):
            continue
        query = index.unit(terms, np.ones(len(terms)))
        [(found, cosines)] = index.nearest([(terms, query)], 25)
        exact = dense[:, terms] @ query
        assert exact[found] == pytest.approx(cosines)
        # All that are as close as the 25th are there, and nothing else.
        assert set(found) == set(np.flatnonzero((exact >= np.sort(exact)[-25] - 1e-9) & (exact > 0)))


def test_vocabulary_keeps_few_words_but_knows_all():
    words = sorted(f"w{n}" for n in range(60_000))
    vocabulary = toxicity.Vocabulary(words)
    for _ in range(2):
        terms, counts = vocabulary.vector(" ".join([*words, *words[-5:]]))
        assert terms.tolist() == list(range(60_000))
        assert counts.tolist() == [1] * 59_995 + [2] * 5
    assert 0 < len(vocabulary) <= 50_000


def test_slices_hold_every_row_once():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(start, end))}) for start, end in ((0, 1300), (1300, 1300), (1300, 1812))]
    slices = list(in_slices(iter(batches)))
    assert [n for part in slices for n in part.column(0).to_pylist()] == list(range(1812))
    assert max(part.num_rows for part in slices) <= 512


def test_ids_never_decide_a_score(spark):
    texts = _texts(random.Random(2), 300)
    texts = [(n, text, label) for n, (_, text, label) in enumerate(texts + [(0, t, 1 - l) for _, t, l in texts[:150]])]
    scores = []
    for ids in (range(len(texts)), range(len(texts), 0, -1)):
        rows = spark.createDataFrame([(i, t, l) for i, (_, t, l) in zip(ids, texts)], "id long, text string, label int")
        got = toxicity_scores(rows.withColumnRenamed("id", "doc_id"), rows).collect()
        scores.append([s for _, s in sorted((abs(r.doc_id - ids[0]), r.score) for r in got)])
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_held_out_accuracy(spark):
    rows = _texts(random.Random(8), 1500)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, text string, label int, score string")
    docs = frame.withColumnRenamed("id", "doc_id")
    got = toxicity_scores(docs, frame.where("id % 5 <> 0"), most_examples=1000).collect()
    truth = {i: label for i, _, label in rows}
    right = [r.predicted == truth[r.doc_id] for r in got if r.doc_id % 5 == 0]
    assert len(got) == len(rows) and sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "grumbling"), (2, "a " * 100_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "id long, text string, label int")
    assert toxicity_scores(docs, none).count() == 4
    assert toxicity_scores(docs.limit(0), none).count() == 0
    one = spark.createDataFrame([(1, "x", 1), (2, None, None)], "id long, text string, label int")
    assert {r.predicted for r in toxicity_scores(docs, one).collect()} <= {0, 1}


def test_sample_tables(spark, data_dir):
    truth = dict(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic").collect())
    rows = [r for r in jobs.document_toxicity(spark, f"{data_dir}/sf0.1").collect() if r.held_out and r.doc_id in truth]
    hits = sum(r.predicted and truth[r.doc_id] for r in rows)
    assert hits / sum(truth[r.doc_id] for r in rows) > 0.8
    assert hits / sum(r.predicted for r in rows) > 0.8
