"""Near-duplicate texts: a Jaccard join over word shingles with a MinHash LSH forest.

Each text gets one MinHash signature per tree, a string of bytes.  The signatures of
a tree form a prefix trie, and two texts meet below a node when their signatures
share its prefix.  Prefixes start as long as pairs at the similarity threshold are
expected to allow for the target recall.  The links of a sample of texts, found by
comparing the sample with every text, then show which share of links really meets,
and the prefixes are shortened until that share reaches the target too.

Texts that meet are chained into candidate clusters.  Every cluster's texts are
then compared exactly, each pair once, in blocks of bounded size: only link
counts and cluster labels leave a block, never the pairs.  Texts with the same
shingles are compared once, however many copies there are.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally.llm.components import connected_components
from shapetally.llm.shingles import shingle_set
from shapetally.llm.tables import stored

log = logging.getLogger("shapetally.near_duplicates")

TREES = 24
DEPTH = 12
RECALL = 0.995
_AUDIT_TEXTS = 512
_AUDIT_BYTES = 16 << 10  # longest audited text; recall does not depend on length
_BLOCK_TEXTS = 512
_BLOCK_BYTES = 8 << 20
_COLUMNS = 4096


def matched_prefix(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Longest signature prefix at which pairs of ``similarity`` still meet often enough."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


class Forest:
    """MinHash signatures of shingle sets: per tree, ``depth`` bytes that spell a path from its root."""

    def __init__(self, trees: int, depth: int):
        random = np.random.default_rng(7)
        self.trees, self.depth = trees, depth
        self._factor = random.integers(1, 2**31, (trees * depth, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self._offset = random.integers(0, 2**32, (trees * depth, 1), dtype=np.uint32)

    def paths(self, shingles: np.ndarray) -> np.ndarray:
        """One row of bytes per tree."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(self.trees * self.depth, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), 4096):
            hashed = values[start : start + 4096] * self._factor + self._offset
            np.minimum(low, hashed.min(axis=1), out=low)
        return low.astype(np.uint8).reshape(self.trees, self.depth)


class Audit:
    """Sampled texts that are compared with every text, to see how deep linked texts meet."""

    def __init__(self, texts: Iterable[str], words: int, similarity: float, forest: Forest):
        sets = {s.tobytes(): s for s in (shingle_set(t, words) for t in texts) if len(s)}
        sets = list(sets.values())
        self._similarity = similarity
        self._sizes = np.array([len(s) for s in sets], np.int64)
        self._paths = [forest.paths(s) for s in sets]
        shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
        order = np.argsort(shingles, kind="stable")
        self._owner = np.repeat(np.arange(len(sets), dtype=np.int32), self._sizes)[order]
        self._known, self._first, self._uses = np.unique(shingles[order], return_index=True, return_counts=True)

    def meetings(self, shingles: np.ndarray, paths: np.ndarray) -> list[dict]:
        """Per audited text linked with this one, the longest prefix they share in any tree."""
        if not len(self._known):
            return []
        at = np.minimum(np.searchsorted(self._known, shingles), len(self._known) - 1)
        at = at[self._known[at] == shingles]
        if not len(at):
            return []
        uses = self._uses[at]
        within = np.arange(int(uses.sum())) - np.repeat(np.cumsum(uses) - uses, uses)
        common = np.bincount(self._owner[np.repeat(self._first[at], uses) + within], minlength=len(self._sizes))
        union = self._sizes + len(shingles) - common
        # Equal sets always meet and would hide what other pairs do.
        links = np.flatnonzero((common >= self._similarity * union - 1e-9) & (common < union))
        return [
            {"audited": int(i), "shared": int(np.logical_and.accumulate(self._paths[i] == paths, axis=1).sum(axis=1).max())}
            for i in links
        ]


def audited_texts(texts: DataFrame, count: int = _AUDIT_TEXTS) -> list[str]:
    """The distinct texts of the ``count`` rows with the lowest hashes (columns id, text_key, n_bytes, text).

    Every partition offers ``count`` rows to the choice, so these are hashes
    only; the texts are fetched once it is made.
    """
    short = texts.where(f"n_bytes <= {_AUDIT_BYTES}").select(F.xxhash64("id", "text_key", F.lit("audit")).alias("rank"), "text")
    ranks = [r.rank for r in short.select("rank").orderBy("rank").limit(count).collect()]
    if not ranks:
        return []
    # Copies of a row share its hash; only one of their texts is sent.
    chosen = short.where(F.col("rank") <= ranks[-1]).groupBy("rank").agg(F.first("text").alias("text"))
    return [r.text for r in chosen.collect()]


def shortened_prefix(prefix: int, meetings: Iterable[tuple[int, int, int]], recall: float = RECALL) -> tuple[int, float | None]:
    """Shorten ``prefix`` until audited links meet often enough; returns it and the recall measured.

    ``meetings`` holds audited text, longest shared prefix and number of links.
    Every audited text with links weighs the same, so that one large group
    cannot hide what others lose.  Without links nothing is measured.
    """
    links: dict[int, dict[int, int]] = {}
    for audited, shared, count in meetings:
        links.setdefault(audited, {})[shared] = count
    if not links:
        return prefix, None

    def found(length: int) -> float:
        shares = (sum(n for shared, n in own.items() if shared >= length) / sum(own.values()) for own in links.values())
        return sum(shares) / len(links)

    while prefix > 1 and found(prefix) < recall:
        prefix -= 1
    return prefix, found(prefix)


def _signatures(texts: DataFrame, words: int, forest: Forest, audit: Audit) -> DataFrame:
    """Shingle-set key, signatures and audited links of each text (columns row, text)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, paths, meetings = [], [], [], []
            for value in batch.column("text"):
                shingles = shingle_set(value.as_py(), words)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                own = forest.paths(shingles) if len(shingles) else None
                paths.append(None if own is None else own.tobytes())
                meetings.append([] if own is None else audit.meetings(shingles, own))
            columns = {name: batch.column(name) for name in ("id", "row", "text_key", "n_bytes")}
            yield pa.RecordBatch.from_pydict(
                columns
                | {
                    "set_key": pa.array(keys, pa.binary()),
                    "shingles": pa.array(counts, pa.int64()),
                    "paths": pa.array(paths, pa.binary()),
                    "meetings": pa.array(meetings, pa.list_(pa.struct([("audited", pa.int32()), ("shared", pa.int32())]))),
                }
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        sign,
        f"id {kind}, row bigint, text_key bigint, n_bytes int, set_key binary, shingles bigint, paths binary, "
        "meetings array<struct<audited int, shared int>>",
    )


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of which shingle sets reach ``similarity``; a set links with itself."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(count), sizes.astype(np.int64))
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1  # a shingle of one set cannot be shared
    shared = uses[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((count, count), np.float64)
    last = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, last, _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        present = np.zeros((count, min(_COLUMNS, last - start)), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    links = common >= similarity * union - 1e-9
    np.fill_diagonal(links, True)
    return links


def _verified(candidates: DataFrame, words: int, similarity: float) -> DataFrame:
    """Compare the texts of each block pair; returns row, links and lowest linked row."""

    def verify(key: tuple, table: pa.Table) -> pa.Table:
        rows, first = np.unique(table.column("row").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        texts, block, copies = (table.column(n) for n in ("text", "block", "copies"))
        links = linked([shingle_set(t.as_py(), words) for t in texts], similarity)
        block, copies = block.to_numpy(), copies.to_numpy()
        if key[1].as_py() != key[2].as_py():  # pairs inside a block are counted in its own group
            links &= block[:, None] != block[None, :]
            np.fill_diagonal(links, True)
        label, before = np.arange(len(rows)), None
        while before is None or (label != before).any():
            before, label = label, np.where(links, label, len(rows)).min(axis=1)
        return pa.table({"row": rows, "links": links @ copies - copies, "low": rows[label]})

    return candidates.groupBy("cluster", "one", "two").applyInArrow(verify, "row bigint, links bigint, low bigint")


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link texts whose sets of ``words``-word shingles have Jaccard ``similarity`` or more.

    Returns one row per input row: the id, ``class_id`` (smallest id reachable
    over links), ``n_links`` (other rows linked directly, copies included),
    ``kept`` (true for one row per class, with the id ``class_id``) and
    ``text_key``, the text's ``xxhash64``.  Words are separated by ASCII white
    space and compared as they are.  Texts of fewer words count as one shingle.
    NULL, empty and blank texts link with nothing.  A NULL id names a class
    only where it has no other.  Other columns are left out.
    """
    texts = docs.select(
        docs[id_column].alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.coalesce(docs[text_column], F.lit(""))).alias("text_key"),
        F.octet_length(docs[text_column]).alias("n_bytes"),
        F.coalesce(docs[text_column], F.lit("")).alias("text"),
    )
    forest = Forest(TREES, matched_prefix(similarity))
    audit = Audit(audited_texts(texts), words, similarity, forest)
    signed = stored(_signatures(texts, words, forest, audit), "text-signatures")
    met = signed.select(F.explode("meetings").alias("met")).groupBy("met.audited", "met.shared").count()
    prefix, measured = shortened_prefix(forest.depth, map(tuple, met.collect()))
    log.info("prefixes of %d bytes; measured recall: %s", prefix, measured)

    # One representative for all texts with the same shingles.
    sets = signed.where("shingles > 0").groupBy("set_key").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    sets = stored(sets, "shingle-sets")
    heads = signed.join(sets.select("row", "copies"), "row").select("row", "copies", "id", "text_key", "n_bytes", "paths")

    # Texts below one node of a tree hang on the node's first text.
    trees = F.sequence(F.lit(0), F.lit(TREES - 1))
    node = lambda tree: F.xxhash64(tree, F.substring("paths", tree * forest.depth + 1, F.lit(prefix)))
    placed = heads.select("row", F.posexplode(F.transform(trees, node)).alias("tree", "node"))
    nodes = placed.groupBy("tree", "node").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    met = placed.join(nodes.where("size > 1"), ["tree", "node"]).select(F.col("row").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(met.where("a <> b")).select(F.col("node").alias("row"), F.col("component").alias("cluster"))

    # The clusters' texts, dealt into blocks; every pair of blocks is compared once.
    clustered = heads.select("row", "copies", "id", "text_key", "n_bytes").join(clusters, "row")
    sizes = clustered.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / _BLOCK_TEXTS, F.sum("n_bytes") / _BLOCK_BYTES)).alias("blocks")
    )
    wanted = clustered.join(sizes, "cluster")
    bodies = texts.select(F.col("id").alias("own_id"), F.col("text_key").alias("own_key"), "text")
    fetched = bodies.join(wanted, bodies.own_id.eqNullSafe(wanted.id) & (bodies.own_key == wanted.text_key))
    dealt = fetched.select("cluster", "row", "copies", "text", "blocks").withColumn(
        "block", F.pmod(F.xxhash64("row"), F.col("blocks"))
    )
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "cluster", "row", "copies", "text", "block",
        F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
    )
    checked = stored(_verified(paired, words, similarity), "verified-links")

    counts = checked.groupBy("row").agg(F.sum("links").alias("links"))
    joined = connected_components(checked.select(F.col("row").alias("a"), F.col("low").alias("b")))
    joined = joined.select(F.col("node").alias("row"), "component")
    classes = sets.join(counts, "row", "left").join(joined, "row", "left").select(
        "set_key",
        F.coalesce("component", "row").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    labelled = stored(
        signed.select("id", "row", "text_key", "set_key").join(classes, "set_key", "left")
        .select("id", "row", "text_key", F.coalesce("component", "row").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "labelled-texts",
    )
    first = labelled.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return labelled.join(first, "component").select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("class_id"),
        F.col("n_links").cast("bigint").alias("n_links"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_key",
    )
