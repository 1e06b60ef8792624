"""Near-duplicate embeddings, found by searching a pruned neighbour graph.

Vectors join the shards of their nearest centres, so shards overlap.  A label uses
as many centres as its own vectors need.  Where there are too few for that, each
centre's vectors are split again, by the direction in which they lie from it.  Every
shard links its vectors to near ones in clearly different directions (robust
pruning), and the shards' adjacency lists are united.  Each vector then searches
its own shard: from the medoid and itself, greedily towards closer vectors, and
on through everything within range.  Found links are verified in double
precision.  A shard hands on how many links each vector has and one link per
vector that holds the found groups together, never all pairs of a group.  An
audit compares a sample with brute force; if the average recall of its linked
vectors is too low, shards overlap more and the search runs again.  Where links
are too rare for a sample, the overlap doubles until that adds hardly any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapetally.llm.components import connected_components
from shapetally.llm.tables import partitions_for, stored

SHARD_VECTORS = 1000
OVERLAP = 2
RECALL = 0.95
_MOST_CENTRES = 4096
_DEGREE = 16
_CANDIDATES = 48
_SPREAD = 1.2
_BEAM = 8
_QUERIES = 256
_ASSIGNED = 1024
_AUDITED = 1024
_MOST_AUDITED = 16_384
_LINKED = 256
_STEPS = 100_000


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors of a list column, in double precision."""
    rows = np.array(column.to_pylist(), np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """Robust-pruned out-neighbours of each vector among all of them."""
    count, found = len(vectors), []
    size = min(_CANDIDATES, count - 1)
    for start in range(0, count, _QUERIES):
        own = vectors[start : start + _QUERIES]
        cosines = own @ vectors.T
        cosines[np.arange(len(own)), np.arange(start, start + len(own))] = -2
        near = np.argpartition(-cosines, size - 1, axis=1)[:, :size] if size else np.empty((len(own), 0), np.int64)
        order = np.argsort(-np.take_along_axis(cosines, near, 1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosines, near, 1), 0))
        between = np.sqrt(np.maximum(2 - 2 * np.einsum("ncd,nkd->nck", vectors[near], vectors[near]), 0))
        open_, kept = np.ones(near.shape, bool), np.zeros(near.shape, bool)
        for c in range(size):  # a kept neighbour covers what lies closer to it
            kept[:, c] = open_[:, c] & (kept.sum(axis=1) < _DEGREE)
            open_ &= ~(kept[:, c, None] & (_SPREAD * between[:, c] <= away))
        found += [row[keep] for row, keep in zip(near, kept)]
    return found


def range_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each query with the indexes within cosine ``least`` of it, by walking ``graph`` (padded with -1)."""
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    for start in range(0, len(queries), _QUERIES):
        own = queries[start : start + _QUERIES]
        line = np.arange(len(own))
        seen = np.full((len(own), len(vectors)), -2.0)
        seen[line, medoid] = vectors[own] @ vectors[medoid]
        seen[line, own] = 1.0
        done = np.zeros(seen.shape, bool)
        while True:
            beam = min(_BEAM, seen.shape[1]) - 1
            edge = -np.partition(-seen, beam, axis=1)[:, beam]
            wanted = (seen > -2) & ~done & (seen >= np.minimum(edge, least)[:, None])
            query, node = np.nonzero(wanted)
            if not len(query):
                break
            done[query, node] = True
            part = max(1, _STEPS // graph.shape[1])
            for low in range(0, len(query), part):  # a dense region opens many nodes at once
                step = graph[node[low : low + part]]
                source, step = np.repeat(query[low : low + part], step.shape[1]), step.ravel()
                fresh = (step >= 0) & (seen[source, step] == -2)
                source, step = source[fresh], step[fresh]
                seen[source, step] = np.einsum("nd,nd->n", vectors[own[source]], vectors[step])
        for query, row in zip(own, seen):
            yield int(query), np.flatnonzero(row >= least)


def _label_shards(heads: DataFrame) -> dict:
    """How many shards each label needs; labels that fit one are left out."""
    large = heads.groupBy("label").count().where(F.col("count") > SHARD_VECTORS).collect()
    return {label: partitions_for(rows, SHARD_VECTORS) for label, rows in large}


def _sampled(heads: DataFrame, wanted: int, *seed: Column) -> np.ndarray:
    """A random sample of up to ``wanted`` vectors, at most ``_MOST_CENTRES``."""
    sample = heads.orderBy(F.xxhash64("row", *seed)).limit(min(wanted, _MOST_CENTRES)).select("vector")
    return _matrix(pa.array([r[0] for r in sample.collect()]))


def _spread_out(sample: np.ndarray) -> np.ndarray:
    """Those unit vectors of ``sample`` that are not close to one before them."""
    chosen: list[int] = []
    for n in range(len(sample)):
        if not chosen or (sample[chosen] @ sample[n]).max() < 0.9:
            chosen.append(n)
    return sample[chosen]


def _directions(heads: DataFrame, centres: np.ndarray, wanted: int) -> np.ndarray:
    """Up to ``wanted`` directions in which sampled vectors lie from their nearest centre."""
    if wanted <= 1:
        return centres[:1]
    sample = _sampled(heads, wanted, F.lit("directions"))
    away = sample - centres[(sample @ centres.T).argmax(axis=1)]
    length = np.linalg.norm(away, axis=1)
    away = away[length > 1e-6] / length[length > 1e-6, None]
    return _spread_out(away) if len(away) else centres[:1]


def _nearest(vectors: np.ndarray, centres: np.ndarray, usable: np.ndarray, most: int) -> np.ndarray:
    """Each vector's ``most`` nearest among its first ``usable`` centres, padded with -1."""
    away = -(vectors @ centres.T)
    away[np.arange(len(centres)) >= usable[:, None]] = np.inf
    order = np.argsort(away, axis=1, kind="stable")[:, :most]
    return np.where(np.arange(order.shape[1]) < usable[:, None], order, -1)


def shard_places(
    vectors: np.ndarray, shards: np.ndarray, centres: np.ndarray, directions: np.ndarray, overlap: int
) -> np.ndarray:
    """The shards each vector joins, its home first, padded with -1; its label has ``shards`` of them."""
    usable = np.minimum(shards, len(centres))
    parts = np.minimum(np.maximum(shards // usable, 1), len(directions))
    places = []
    for centre in _nearest(vectors, centres, usable, overlap).T:
        part = _nearest(vectors - centres[centre], directions, parts, overlap)
        places.append(np.where((centre[:, None] >= 0) & (part >= 0), centre[:, None] * len(directions) + part, -1))
    return np.concatenate(places, axis=1)


def _links(
    heads: DataFrame, centres: np.ndarray, directions: np.ndarray, needed: dict, overlap: int, least: float
) -> DataFrame:
    """What each shard finds on its linked rows.

    A label has about ``needed`` shards, one if not given.

    Returns ``row``; ``partners``, the rows linked with it there; ``near``, the
    same with every copy counted; and ``other``, a row of the same linked group.
    Sums over a row's shards count each link once.
    """
    shared = heads.sparkSession.sparkContext.broadcast((centres, directions, needed))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, directions, needed = shared.value
        for batch in (b.slice(low, _ASSIGNED) for b in batches for low in range(0, len(b), _ASSIGNED)):
            shards = np.array([needed.get(label, 1) for label in batch.column(1).to_pylist()], np.int64)
            joined = shard_places(_matrix(batch.column(2)), shards, centres, directions, overlap)
            places = pa.array([row[row >= 0] for row in joined], pa.list_(pa.int64()))
            whole = pa.RecordBatch.from_arrays([*batch.columns, places], names=["row", "label", "vector", "copies", "places"])
            for place in joined.T:
                there = place >= 0
                yield whole.filter(pa.array(there)).append_column("centre", pa.array(place[there], pa.int64()))

    def build(table: pa.Table) -> pa.Table:
        rows = table.column("row").to_numpy()
        near = pruned_neighbours(_matrix(table.column("vector")))
        ends = np.repeat(np.arange(len(rows)), [len(n) for n in near])
        heads_ = np.concatenate(near).astype(np.int64) if near else np.empty(0, np.int64)
        return pa.table({"a": rows[np.concatenate([ends, heads_])], "b": rows[np.concatenate([heads_, ends])]})

    def search(table: pa.Table) -> pa.Table:
        rows = table.column("row").to_numpy()
        order = np.argsort(rows)
        vectors = _matrix(table.column("vector"))
        known = []
        for others in table.column("near").to_pylist():
            at = np.minimum(np.searchsorted(rows[order], others or []), len(rows) - 1).astype(np.int64)
            known.append(order[at][rows[order[at]] == np.array(others or [], np.int64)])
        graph = np.full((len(rows), max(1, *map(len, known))), -1)
        for n, others in enumerate(known):
            graph[n, : len(others)] = others
        here, copies = table.column("centre")[0].as_py(), table.column("copies").to_numpy()
        places = np.array(table.column("places").to_pylist())
        home = places[:, 0]
        partners, near, group = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
        for query, found in range_search(vectors, graph, np.flatnonzero(home == here), least):
            others = found[found != query]
            partners[query] += len(others)
            near[query] += copies[others].sum()
            # The rest count the link themselves, in the shard they search.
            unaware = others[~np.isin(home[others], places[query])]
            partners[unaware] += 1
            near[unaware] += copies[query]
            if len(groups := np.unique(group[found])) > 1:
                group[np.isin(group, groups)] = groups[0]
        linked = (partners > 0) | (group != np.arange(len(rows)))
        return pa.table({"row": rows[linked], "partners": partners[linked], "near": near[linked], "other": rows[group[linked]]})

    kind = heads.schema["label"].dataType.simpleString()
    placed = stored(
        heads.select("row", "label", "vector", "copies").mapInArrow(
            assign,
            f"row bigint, label {kind}, vector {heads.schema['vector'].dataType.simpleString()}, "
            "copies bigint, places array<bigint>, centre bigint",
        ),
        "vector-shards",
    )
    edges = placed.groupBy("label", "centre").applyInArrow(build, "a bigint, b bigint")
    adjacency = stored(edges.groupBy(F.col("a").alias("row")).agg(F.collect_set("b").alias("near")), "vector-graph")
    found = placed.join(adjacency, "row", "left").groupBy("label", "centre").applyInArrow(
        search, "row bigint, partners bigint, near bigint, other bigint"
    )
    return stored(found, "vector-links")


def average_recall(truth: DataFrame, links: DataFrame) -> float:
    """Average share of a vector's links in ``truth`` (row, partners) that ``links`` counts; 1 if there are none."""
    actual, found = (df.groupBy("row").agg(F.sum("partners").alias(name)) for df, name in ((truth, "actual"), (links, "found")))
    share = F.coalesce(F.col("found"), F.lit(0)) / F.col("actual")
    recall = actual.where("actual > 0").join(found, "row", "left").agg(F.avg(share)).first()[0]
    return 1.0 if recall is None else recall


def measured_recall(heads: DataFrame, links: DataFrame, least: float) -> float | None:
    """Average recall of ``links`` per linked vector, by brute force over all vectors for a sample.

    The sample grows until it holds enough vectors with links or the whole
    table.  None if the largest sample has too few.
    """
    size = _AUDITED
    while True:
        asked = heads.orderBy(F.xxhash64("row", F.lit("audit"))).limit(size).select("row", "label", "vector").collect()
        sample = np.array([r.row for r in asked]), np.array([r.label for r in asked]), _matrix(pa.array([r.vector for r in asked]))
        shared = heads.sparkSession.sparkContext.broadcast(sample)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers, labels, matrix = shared.value
            partners = np.zeros(len(numbers), np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                rows, kinds, vectors = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist()), _matrix(batch.column(2))
                for low in range(0, len(numbers), _QUERIES):
                    part = slice(low, low + _QUERIES)
                    near, other = np.nonzero(vectors @ matrix[part].T >= least)
                    true = (kinds[near] == labels[part][other]) & (rows[near] != numbers[part][other])
                    partners[part] += np.bincount(other[true], minlength=len(numbers[part]))
            yield pa.RecordBatch.from_pydict({"row": numbers[partners > 0], "partners": partners[partners > 0]})

        truth = stored(heads.select("row", "label", "vector").mapInArrow(compare, "row bigint, partners bigint"), "audited-vectors")
        if len(asked) < size or truth.select("row").distinct().count() >= _LINKED:
            return average_recall(truth, links)
        if size >= _MOST_AUDITED:
            return None
        size *= 4


def vector_duplicates(
    vectors: DataFrame, least: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (id equals
    ``component_id``).  NULL labels, and vectors that are NULL, empty, zero or
    hold NULL or non-finite components, link with nothing.  Equal vectors are
    searched once.  Ids are expected to be unique; repeated rows link with each
    other.  Other columns are left out.
    """
    rows = stored(
        vectors.select(
            vectors[id_column].alias("id"), F.monotonically_increasing_id().alias("row"),
            vectors[label_column].alias("label"), vectors[vector_column].alias("vector"),
        ),
        "vectors",
    )
    infinite = F.lit(float("inf"))
    sound = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < infinite), F.lit(False)))
    usable = rows.where(F.col("label").isNotNull() & (F.size("vector") > 0) & sound & F.exists("vector", lambda x: x != 0))
    same = usable.groupBy("label", "vector").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    heads = stored(same, "distinct-vectors")
    count = heads.count()
    lone = rows.select(F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return lone
    needed, overlap = _label_shards(heads), OVERLAP
    most = max(needed.values(), default=1)
    centres = _spread_out(_sampled(heads, most))
    directions = _directions(heads, centres, most // len(centres))
    links = _links(heads, centres, directions, needed, overlap, least)
    while overlap < max(len(centres), len(directions)):
        recall = measured_recall(heads, links, least)
        if recall is not None and recall >= RECALL:
            break
        before, overlap = links, overlap * 2
        links = _links(heads, centres, directions, needed, overlap, least)
        if recall is None and average_recall(links, before) >= RECALL:
            break

    counts = links.groupBy("row").agg(F.sum("near").alias("near"))
    ties = links.where("row <> other").select(F.col("row").alias("a"), F.col("other").alias("b"))
    parts = connected_components(ties).withColumnRenamed("node", "row")
    classes = heads.join(counts, "row", "left").join(parts, "row", "left").select(
        F.col("label").alias("its_label"), F.col("vector").alias("its_vector"),
        F.coalesce("component", "row").alias("component"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    matched = rows.join(classes, (rows.label == classes.its_label) & (rows.vector == classes.its_vector), "left")
    labelled = stored(
        matched.select("id", F.coalesce("component", "row").alias("component"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")),
        "labelled-vectors",
    )
    least_id = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled.join(least_id, "component").select(
        F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
