"""Toxicity scores from the nearest labelled examples.

Texts and examples are TF-IDF vectors over all words of the examples and those
word beginnings that go with the label.  Document frequencies come from the whole
corpus.  A term counts more the more its presence depends on the label, but none
is left out.  The search is exact: an inverted index adds up the rarer terms in
full and keeps, for each frequent term and block of examples, the largest weight,
so that frequent terms are looked up only in blocks that can still reach the
nearest examples.  The few terms that a tenth of all examples hold make a dense
matrix instead, multiplied for many texts at once.  The neighbours vote by their closeness, equally close ones
together, and a logistic fit on the examples' own leave-one-out votes turns votes
into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally.llm.tables import in_slices, partitions_for, stored

EXAMPLES = 8000
NEIGHBOURS = 25
_TELLING = 30.0  # chi-square at which a term gets half of its weight, and a word beginning counts
_BEGINNINGS = (2, 3, 4, 5, 6, 7)
_BLOCK = 64
_FREQUENT = 128
_COMMON_SHARE = 0.1
_TEXTS_AT_ONCE = 64
_SAME = 1e-9  # cosines this close count as equal
_SUMS_AT_ONCE = 8
_KEPT_WORDS = 50_000
_WORDS = re.compile(r"\w+")


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, which a trailing ``*`` marks."""
    return [word, *(f"{word[:n]}*" for n in _BEGINNINGS if len(word) >= n)]


class Vocabulary(dict):
    """Maps a word to the numbers of its known terms.

    The words met first are kept with their numbers, as they include the
    common ones; most others are rare and looked up anew.
    """

    def __init__(self, terms: list[str]):
        super().__init__()
        self._numbers = {term: n for n, term in enumerate(terms)}
        self._openings = {term[: _BEGINNINGS[0]] for term in terms if term.endswith("*")}

    def __missing__(self, word: str) -> list[int]:
        numbers = self._numbers
        if word in numbers:
            found = [numbers[t] for t in word_terms(word) if t in numbers]
            if len(self) < _KEPT_WORDS:
                self[word] = found
            return found
        # Words outside the examples are too many to keep, and mostly seen once.
        if word[: _BEGINNINGS[0]] not in self._openings:
            return []
        return [numbers[t] for t in word_terms(word) if t in numbers]

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and how often each occurs."""
        numbers, times = [], []
        for word, count in Counter(_WORDS.findall(text.lower())).items():
            found = self[word]
            numbers += found
            times += [count] * len(found)
        terms, place = np.unique(np.array(numbers, np.int32), return_inverse=True)
        return terms, np.bincount(place, times, len(terms)).astype(np.int32)


@lru_cache(maxsize=1)
def shared_vocabulary(lines: str) -> Vocabulary:
    """This process's vocabulary of one term a line, so later tasks find known words."""
    return Vocabulary(lines.splitlines())


def term_weights(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """All words of the examples (columns text, label) and their telling beginnings, each with a weight.

    The weight is between 0 and 1 and grows with the chi-square of the term's
    presence and the label.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, positive = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                own = {t for w in set(_WORDS.findall((text.as_py() or "").lower())) for t in word_terms(w)}
                seen.update(own)
                if label.as_py():
                    positive.update(own)
        names = list(seen)
        for start in range(0, len(names), 50_000):
            part = names[start : start + 50_000]
            yield pa.RecordBatch.from_pydict(
                {"term": part, "seen": [seen[t] for t in part], "positive": [positive[t] for t in part]}
            )

    totals = examples.agg(F.count("*"), F.sum("label")).first()
    rows, positives = float(totals[0]), float(totals[1] or 0)
    counted = examples.select("text", "label").mapInArrow(count, "term string, seen bigint, positive bigint")
    a, s, n, p = F.col("positive"), F.col("seen"), F.lit(rows), F.lit(positives)
    spread = s * (n - s) * p * (n - p)
    chi = F.when(spread > 0, n * F.pow(a * n - s * p, 2) / spread).otherwise(0.0)
    chosen = (
        counted.groupBy("term").agg(F.sum("seen").alias("seen"), F.sum("positive").alias("positive"))
        .select("term", chi.alias("chi")).where(~F.endswith("term", F.lit("*")) | (F.col("chi") >= _TELLING))
    ).toArrow().sort_by("term")
    found = chosen.column("chi").to_numpy()
    return chosen.column("term").to_pylist(), (found + 1) / (found + _TELLING)


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the ranges' sizes."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum()), sizes


@dataclass
class ExampleIndex:
    """Block-max inverted index over unit TF-IDF vectors of labelled examples."""

    weights: np.ndarray  # per term
    ids: np.ndarray
    labels: np.ndarray
    starts: np.ndarray  # per term, where its postings begin
    postings: np.ndarray
    values: np.ndarray
    rows: np.ndarray  # per term, its row below, or -1 if it is not frequent
    block_starts: np.ndarray  # per frequent term and block, where its postings begin
    highest: np.ndarray  # per frequent term and block
    columns: np.ndarray  # per term, its row in ``common``, or -1
    common: np.ndarray  # weights of the commonest terms in all examples
    prior: float
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def build(cls, ids, labels, sizes, terms, counts, weights: np.ndarray) -> ExampleIndex:
        """``terms`` and ``counts`` hold the examples' vectors one after the other, ``sizes`` their lengths."""
        ids, labels, sizes, terms, counts = (np.asarray(x) for x in (ids, labels, sizes, terms, counts))
        blank = labels[sizes == 0]
        owner = np.repeat(np.cumsum(sizes > 0) - 1, sizes)
        ids, labels = ids[sizes > 0].astype(np.int64), labels[sizes > 0].astype(float)
        values = (1 + np.log(counts)) * weights[terms]
        values = values / np.sqrt(np.bincount(owner, values**2, len(ids)))[owner]
        # Examples with the same strongest term share a block, which keeps the blocks' maxima apart.
        by_value = np.lexsort((values, owner))
        strongest = terms[by_value[np.flatnonzero(np.diff(owner[by_value], append=-1))]]
        order = np.lexsort((labels, strongest))
        owner = np.argsort(order)[owner]
        by_term = np.lexsort((owner, terms))
        terms, owner, values = terms[by_term], owner[by_term], values[by_term]
        starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        blocks = max(1, -(-len(ids) // _BLOCK))
        held = np.diff(starts)
        commonest = held > max(_FREQUENT, _COMMON_SHARE * len(ids))
        columns = np.where(commonest, np.cumsum(commonest) - 1, -1)
        common = np.zeros((commonest.sum(), blocks * _BLOCK))
        inside = commonest[terms]
        common[columns[terms[inside]], owner[inside]] = values[inside]
        frequent = np.flatnonzero((held > _FREQUENT) & ~commonest)
        rows = np.full(len(weights), -1)
        rows[frequent] = np.arange(len(frequent))
        keys = terms.astype(np.int64) * blocks + owner // _BLOCK
        block_starts = np.searchsorted(keys, (frequent[:, None] * blocks + np.arange(blocks + 1)).ravel())
        highest = np.zeros((len(frequent), blocks))
        inside = rows[terms] >= 0
        np.maximum.at(highest, (rows[terms[inside]], owner[inside] // _BLOCK), values[inside])
        prior = (blank.sum() + 0.1) / (len(blank) + 1)
        index = cls(weights, ids[order], labels[order], starts, owner.astype(np.int32), values, rows, block_starts, highest, columns, common, prior)
        by_owner = np.argsort(owner, kind="stable")
        places = np.split(by_owner, np.cumsum(np.bincount(owner, minlength=len(ids)))[:-1]) if len(ids) else []
        near = index.nearest([(terms[at], values[at]) for at in places], NEIGHBOURS, leave_out=True)
        votes = [index._share(*found) for found in near]
        index._calibrate(np.array(votes), index.labels)
        return index

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.weights[terms]
        return values / np.linalg.norm(values)

    def nearest(
        self, vectors: list[tuple[np.ndarray, np.ndarray]], count: int, leave_out: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per unit vector the ``count`` examples of highest cosine, those as close as the last included, and their cosines.

        With ``leave_out`` the vectors are the examples themselves, and none finds itself.
        """
        for start in range(0, len(vectors), _TEXTS_AT_ONCE):
            part = vectors[start : start + _TEXTS_AT_ONCE]
            dense = np.zeros((len(part), len(self.common)))
            for row, (terms, values) in zip(dense, part):
                columns = self.columns[terms]
                row[columns[columns >= 0]] = values[columns >= 0]
            for n, (vector, scores) in enumerate(zip(part, dense @ self.common), start):
                yield self._nearest(*vector, scores, count, n if leave_out else -1)

    def _nearest(self, terms: np.ndarray, values: np.ndarray, scores: np.ndarray, count: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Complete the ``scores`` that the commonest terms give, as far as needed."""
        rows, blocks, index = self.rows[terms], self.highest.shape[1], self.columns[terms] < 0
        rare, frequent = index & (rows < 0), rows >= 0
        at, sizes = _runs(self.starts[terms[rare]], self.starts[terms[rare] + 1])
        scores = scores + np.bincount(self.postings[at], np.repeat(values[rare], sizes) * self.values[at], len(scores))
        if own >= 0:
            scores[own] = 0
        # What there is so far is a lower bound, so many blocks are out before a frequent term is looked up.
        rows, values = rows[frequent], values[frequent]
        bounds = scores.reshape(blocks, _BLOCK).max(axis=1) + values @ self.highest[rows]
        least = np.partition(scores, -count)[-count] if len(scores) > count else 0.0
        left = np.flatnonzero(bounds >= least - _SAME)
        begin = (rows * (blocks + 1))[:, None] + left
        at, sizes = _runs(self.block_starts[begin].ravel(), self.block_starts[begin + 1].ravel())
        scores += np.bincount(self.postings[at], np.repeat(np.repeat(values, len(left)), sizes) * self.values[at], len(scores))
        if own >= 0:
            scores[own] = 0
        scores = scores.reshape(blocks, _BLOCK)[left].ravel()
        least = np.partition(scores, -count)[-count] if len(scores) > count else 0.0
        found = np.flatnonzero((scores >= least - _SAME) & (scores > 0))
        return left[found // _BLOCK] * _BLOCK + found % _BLOCK, scores[found]

    def _share(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Closeness-weighted share of positive neighbours."""
        closeness = cosines**2
        return float((closeness @ self.labels[found] + 0.5 * self.prior) / (closeness.sum() + 0.5))

    def score(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[int]]]:
        """Calibrated probability of label 1 for terms and their counts, with the nearest examples as evidence."""
        near = self.nearest([(terms, self.unit(terms, counts)) for terms, counts in vectors if len(terms)], NEIGHBOURS)
        for terms, _ in vectors:
            if not len(terms):
                yield float(self.prior), []
                continue
            found, cosines = next(near)
            evidence = self.ids[found[np.lexsort((self.ids[found], -np.round(cosines, 9)))[:3]]].tolist()
            yield float(1 / (1 + np.exp(-np.clip(self.slope * _logit(self._share(found, cosines)) + self.shift, -30, 30)))), evidence

    def _calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Fit a logistic curve to the votes by Newton's method, lightly regularised."""
        if not len(votes) or labels.min() == labels.max():
            return
        inputs, weights = np.stack([_logit(votes), np.ones(len(votes))], 1), np.array([1.0, 0.0])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (labels - chance) - (weights - [1, 0])
            bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2)
            weights = weights + np.linalg.solve(bend, slope)
        if weights[0] > 0:
            self.slope, self.shift = map(float, weights)


def _logit(share):
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def _lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and joined content of a column of lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()


def toxicity_scores(
    docs: DataFrame,
    examples: DataFrame,
    most_examples: int = EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every text of ``docs`` by the labelled ``examples`` nearest to it.

    ``examples`` has the columns id, text and label (0 or 1); rows without a
    label are ignored.  The index holds a random ``most_examples`` of them at
    most.  Returns one row per input row: the id, ``score`` (0 to 1),
    ``predicted`` (1 from a score of 0.5), ``evidence`` (ids of the nearest
    examples) and ``text_key``, the text's ``xxhash64``.  A NULL or empty text, or
    one that shares no word with an example, scores the rate of label 1 among
    empty examples.  Other columns are left out.
    """
    spark = docs.sparkSession
    labelled = examples.where("label is not null")
    share = most_examples / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = stored(labelled.select("id", "text", F.col("label").cast("int").alias("label")), "labelled-examples")
    terms, relevance = term_weights(labelled)
    shared = spark.sparkContext.broadcast("\n".join(terms))
    size = len(terms)
    names = ["id", "extra", "terms", "counts", "summary"]
    lists = pa.list_(pa.int32())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's terms, and at the end how many of the task's texts hold each term."""
        vocabulary, seen, ids = shared_vocabulary(shared.value), np.zeros(size, np.int32), None
        for batch in in_slices(batches):
            vectors, ids = [vocabulary.vector(text.as_py() or "") for text in batch.column(2)], batch.schema.types[0]
            for held, _ in vectors:
                seen[held] += 1
            columns = [pa.array([v[n] for v in vectors], lists) for n in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns, pa.array([False] * len(vectors))], names=names)
        if ids is not None:
            held = np.flatnonzero(seen)
            columns = [pa.array([x], lists) for x in (held.astype(np.int32), seen[held])]
            yield pa.RecordBatch.from_arrays([pa.nulls(1, ids), pa.nulls(1, pa.int64()), *columns, pa.array([True])], names=names)

    def vectors(rows: DataFrame) -> DataFrame:
        kind = rows.schema["id"].dataType.simpleString()
        return rows.mapInArrow(describe, f"id {kind}, extra bigint, terms array<int>, counts array<int>, summary boolean")

    key = F.xxhash64(F.coalesce(docs[text_column], F.lit("")))
    texts = stored(vectors(docs.select(docs[id_column].alias("id"), key.alias("extra"), docs[text_column].alias("text"))), "text-terms")
    total = texts.where("not summary").count()
    idf = np.log((1 + total) / (1 + _document_frequencies(texts.where("summary"), size))) + 1
    known = vectors(labelled.select("id", F.col("label").cast("bigint").alias("extra"), "text")).where("not summary").toArrow()
    (sizes, held), (_, counts) = _lists(known.column("terms")), _lists(known.column("counts"))
    index = ExampleIndex.build(known.column("id").to_numpy(), known.column("extra").to_numpy(), sizes, held, counts, idf * relevance)
    index = spark.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_vocabulary.cache_clear()  # scoring needs the index only, and a process outlives its task
        for batch in in_slices(batches):
            scored = list(index.value.score([(t.values.to_numpy(), c.values.to_numpy()) for t, c in zip(batch.column(2), batch.column(3))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], pa.list_(pa.int64()))],
                names=["id", "text_key", "score", "evidence"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    scored = texts.where("not summary").drop("summary").mapInArrow(score, f"id {kind}, text_key bigint, score double, evidence array<bigint>")
    return scored.select(
        F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence", "text_key"
    )


def _document_frequencies(summaries: DataFrame, terms: int) -> np.ndarray:
    """Sum of the tasks' counts (columns terms, counts), added up on the executors until few rows are left."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for held, counts in zip(batch.column(0), batch.column(1)):
                total[held.values.to_numpy()] += counts.values.to_numpy()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([held], pa.list_(pa.int64())), pa.array([total[held]], pa.list_(pa.int64()))], names=["terms", "counts"])

    rows, left = summaries.select("terms", "counts"), summaries.count()
    while left > _SUMS_AT_ONCE:
        left = partitions_for(left, _SUMS_AT_ONCE)
        rows = rows.repartition(left).mapInArrow(add, "terms array<bigint>, counts array<bigint>")
    found = rows.toArrow()
    (_, held), (_, counts) = _lists(found.column("terms")), _lists(found.column("counts"))
    return np.bincount(held, counts, terms)
