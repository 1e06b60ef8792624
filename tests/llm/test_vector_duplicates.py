"""Embedding near-duplicates against brute force, on vectors made up for the tests."""

import numpy as np

from shapetally.llm import vector_duplicates as module
from shapetally.llm.vector_duplicates import vector_duplicates


def _rows():
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(500):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 5)):
            rows.append((len(rows), int(rng.integers(0, 2)), (centre + rng.normal(size=16) * 0.1).astype(np.float32).tolist()))
    rows += [(len(rows) + i, 0, rows[3][2]) for i in range(40)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return rows + [(5000 + i, 0, v) for i, v in enumerate(odd)] + [(6000, None, rows[3][2])]


def test_links_match_brute_force(spark):
    rows = _rows()
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, row string")
    got = {r.vec_id: r for r in vector_duplicates(frame.repartition(4)).collect()}
    good = [r for r in rows if r[0] < 5000]
    matrix = np.array([r[2] for r in good], np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([r[1] for r in good])
    links = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    component, before = np.arange(len(good)), None
    while before is None or (component != before).any():
        before, component = component, np.where(links, component, len(good)).min(axis=1)
    expected = links.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(good))])
    assert len(got) == len(rows) and (found <= expected).all() and found.sum() >= 0.98 * expected.sum()
    assert np.mean([got[i].component_id == component[i] for i in range(len(good))]) > 0.98
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in got if i >= 5000)


def test_large_label_is_spread_over_shards(spark, monkeypatch):
    frames, store = {}, module.stored
    monkeypatch.setattr(module, "stored", lambda df, label: frames.setdefault(label, store(df, label)))
    monkeypatch.setattr(module, "SHARD_VECTORS", 50)
    monkeypatch.setattr(module, "RECALL", 0)
    rng = np.random.default_rng(2)
    rows = [(i, max(0, i - 1000), rng.normal(size=16).tolist()) for i in range(1040)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert vector_duplicates(frame).count() == len(rows)
    shards = frames["vector-shards"].groupBy("label", "centre").count().collect()
    assert max(s["count"] for s in shards) < 400 and sum(s.label > 0 for s in shards) == 39


def test_few_centres_are_split_by_direction(spark, monkeypatch):
    frames, store = {}, module.stored
    monkeypatch.setattr(module, "stored", lambda df, label: frames.setdefault(label, store(df, label)) if label == "vector-shards" else store(df, label))
    monkeypatch.setattr(module, "SHARD_VECTORS", 50)
    monkeypatch.setattr(module, "_MOST_CENTRES", 5)
    rng = np.random.default_rng(4)
    pairs = np.repeat(rng.normal(size=(600, 16)), 2, axis=0) + rng.normal(size=(1200, 16)) * 0.01
    rows = [(i, 0, v.tolist()) for i, v in enumerate(pairs)] + [(2000, 1, pairs[0].tolist())]
    got = {r.vec_id: r for r in vector_duplicates(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    assert np.mean([got[i].component_id == i - i % 2 and got[i].n_links == 1 for i in range(1200)]) > 0.9
    assert got[2000].n_links == 0
    assert frames["vector-shards"].where("label = 0").select("centre").distinct().count() > 15


def test_recall_counts_vectors_not_links(spark):
    rng = np.random.default_rng(3)
    group = rng.normal(size=16) + rng.normal(size=(300, 16)) * 0.01
    pairs = np.repeat(rng.normal(size=(300, 16)), 2, axis=0) + rng.normal(size=(600, 16)) * 0.01
    rows = [(i, 0, v.tolist()) for i, v in enumerate([*group, *pairs])]
    heads = spark.createDataFrame(rows, "row long, label int, vector array<double>")
    # Every link of the group is found, every pair is lost.
    links = spark.createDataFrame([(i, 299) for i in range(300)], "row long, partners long")
    assert 0.2 < module.measured_recall(heads, links, 0.98) < 0.5


def test_empty_and_lone(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert vector_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert vector_duplicates(spark.createDataFrame([(1, 1, [1.0, 2.0]), (2, 1, None)], schema)).count() == 2
