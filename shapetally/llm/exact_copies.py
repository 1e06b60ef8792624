"""Exact copies of texts, found with counting quotient filters.

Every partition folds its texts' 64-bit fingerprints into a counting quotient
filter: a fingerprint's leading bits name a slot, the sorted remaining bits
stand in that slot's run, and each carries a count.  Filters of the same slice
of the fingerprint space merge without loss by merging their sorted remainders,
so thousands of copies in one partition travel as one entry.  Only texts whose
fingerprint is counted more than once are read again and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapetally.llm.tables import partitions_for, stored

_SLOT_BITS = 10
_FINGERPRINTS_PER_SLICE = 500_000
_BROADCAST_FINGERPRINTS = 1_000_000  # 8 MB


class QuotientFilter:
    """Counted fingerprints of one slice: runs of sorted remainders, for filled slots only."""

    def __init__(self, slots: np.ndarray, runs: np.ndarray, remainders: np.ndarray, slice_bits: int):
        self.slots, self.runs, self.remainders = slots, runs, remainders
        self.remainder_bits = np.uint64(64 - slice_bits - _SLOT_BITS)

    @classmethod
    def of(cls, fingerprints: np.ndarray, slice_bits: int) -> QuotientFilter:
        """``fingerprints`` (uint64) are sorted, distinct and share their slice."""
        bits = np.uint64(64 - slice_bits - _SLOT_BITS)
        slots = (fingerprints >> bits) & np.uint64((1 << _SLOT_BITS) - 1)
        filled, runs = np.unique(slots.astype(np.uint16), return_counts=True)
        return cls(filled, runs.astype(np.uint32), fingerprints & ((np.uint64(1) << bits) - np.uint64(1)), slice_bits)

    def within_slice(self) -> np.ndarray:
        """Slot and remainder joined again, in ascending order."""
        return (np.repeat(self.slots.astype(np.uint64), self.runs) << self.remainder_bits) | self.remainders


def merge_sorted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of sorted keys; equal keys add their counts."""
    joined, added = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(joined, kind="stable")  # the parts are sorted already
    joined, added = joined[order], added[order]
    first = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]]))
    return joined[first], np.add.reduceat(added, first)


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """Values of the single bigint column ``fingerprint`` that occur more than once."""
    slice_bits = (partitions_for(rows, _FINGERPRINTS_PER_SLICE) - 1).bit_length()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.unique(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64), return_counts=True) for b in batches]
        if not seen:
            return
        keys, counts = merge_sorted(*map(list, zip(*seen)))
        slices = (keys >> np.uint64(63 - slice_bits)) >> np.uint64(1)
        cuts = [0, *(np.flatnonzero(slices[1:] != slices[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            block = QuotientFilter.of(keys[start:end], slice_bits)
            yield pa.RecordBatch.from_pydict(
                {
                    "slice": pa.array([int(slices[start])], pa.int64()),
                    "slots": [block.slots.tobytes()],
                    "runs": [block.runs.tobytes()],
                    "remainders": [block.remainders.tobytes()],
                    "counts": [counts[start:end].astype(np.int64).tobytes()],
                }
            )

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = [], []
        for row in table.to_pylist():
            parts = (np.frombuffer(row[n], t) for n, t in (("slots", np.uint16), ("runs", np.uint32), ("remainders", np.uint64)))
            block = QuotientFilter(*parts, slice_bits)
            keys.append(block.within_slice())
            counts.append(np.frombuffer(row["counts"], np.int64))
        merged, total = merge_sorted(keys, counts)
        top = np.uint64((key[0].as_py() << (64 - slice_bits)) if slice_bits else 0)
        return pa.table({"fingerprint": (merged[total > 1] | top).view(np.int64)})

    filters = fingerprints.mapInArrow(build, "slice bigint, slots binary, runs binary, remainders binary, counts binary")
    return filters.groupBy("slice").applyInArrow(merge, "fingerprint bigint")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the rows of ``docs`` by identical text; the largest id of a group stays.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept``, ``text_sha256`` and ``text_key``, the text's
    ``xxhash64``.  A NULL text equals an empty one.  A NULL id stays only where its group has no other.  Of
    several rows with the id that stays, exactly one is kept.  Other columns
    are left out.
    """
    text: Column = F.coalesce(docs[text_column], F.lit(""))
    texts = docs.select(docs[id_column].alias("id"), text.alias("text"))
    digests = stored(
        texts.select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("text").alias("fingerprint"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        ),
        "text-digests",
    )
    repeated = stored(repeated_fingerprints(digests.select("fingerprint"), digests.count()), "repeated-fingerprints")
    if repeated.count() <= _BROADCAST_FINGERPRINTS:
        repeated = F.broadcast(repeated)
    # Grouping by the text itself compares bytes; copies combine before the shuffle.
    groups = (
        texts.withColumn("fingerprint", F.xxhash64("text"))
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    groups = stored(groups, "copied-texts")
    staying = digests.join(groups, "digest").where(F.col("id").eqNullSafe(F.col("keep_id")))
    staying = staying.groupBy("digest").agg(F.min("row").alias("keep_row"))
    return (
        digests.join(groups.join(staying, "digest"), "digest", "left")
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("keep_row").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            (F.col("keep_row").isNull() | (F.col("row") == F.col("keep_row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            F.col("fingerprint").alias("text_key"),
        )
    )
