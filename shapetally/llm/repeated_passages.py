"""Remove passages that occur more than once: word windows found by doubling.

Short windows are counted first.  Only texts with a window that repeats go on,
and only around such windows are those of twice the length looked at, until the
wanted length is reached or nothing repeats any more.

Before the last length not every window is counted.  Each wanted window is stood
for by the shorter one inside it that has the smallest hash.  Equal wanted windows
pick equal ones, so no repeat is missed, and about one window in ten is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally.llm.shingles import word_hashes
from shapetally.llm.tables import stored

WINDOW = 35
_SHORTEST = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_WORDS_AT_ONCE = 1 << 18


def doubling_lengths(window: int) -> list[int]:
    """Window lengths to count, each about half of the next, up to ``window``."""
    lengths = [window]
    while (half := -(-lengths[0] // 2)) >= _SHORTEST:
        lengths.insert(0, half)
    return lengths


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from the words' own hashes."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(words), _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers)])
    runs = (sums[length:] - sums[:-length]) * np.cumprod(np.full(len(sums) - length, _BACK))
    runs = (runs ^ (runs >> np.uint64(32))) * _SPREAD
    return runs ^ (runs >> np.uint64(29))


def stand_ins(words: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the window that stands for each wanted one starts, and all hashes of its length."""
    hashes, span = window_hashes(words, length), window - length + 1
    if len(hashes) < span:
        return np.empty(0, np.int64), hashes
    picked = [
        np.lib.stride_tricks.sliding_window_view(hashes[start : start + _WORDS_AT_ONCE + span - 1], span).argmin(axis=1)
        for start in range(0, len(hashes) - span + 1, _WORDS_AT_ONCE)
    ]
    picked = np.concatenate(picked)
    return picked + np.arange(len(picked)), hashes


def first_windows(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """Hashes of the windows of ``length`` to count in a text of which nothing is known."""
    picked, hashes = stand_ins(words, length, window)
    return hashes[np.unique(picked)]


def longer_windows(words: np.ndarray, repeated: np.ndarray, length: int, longer: int, window: int) -> np.ndarray:
    """Hashes of the windows of ``longer`` to count where those of ``length`` are ``repeated``."""
    picked, hashes = stand_ins(words, length, window)
    alive = np.isin(hashes[picked], repeated)
    picked, hashes = stand_ins(words, longer, window)
    return hashes[np.unique(picked[alive])]


def covered_words(words: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window whose hash is ``repeated``."""
    found = np.isin(window_hashes(words, window), repeated)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(found)] += found
    edges[window : window + len(found)] -= found
    return np.cumsum(edges)[:-1] > 0


def _spans(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).view(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _bytes(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the words of each text that lie in a repeated run of ``window`` words.

    Words are separated by ASCII white space and compared as they are.  A run is
    repeated if it starts anywhere else too, in the same text or another one.
    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``removed``
    (ranges of words, from 0, end excluded), ``kept_sha256`` (of the other
    words, joined by one space) and ``text_key``, the text's ``xxhash64``.  NULL,
    empty and short texts lose nothing.  Other columns are left out.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    lengths = doubling_lengths(window)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(
        docs[id_column].alias("id"), F.xxhash64(F.coalesce(docs[text_column], F.lit(""))).alias("text_key"), docs[text_column].alias("text")
    )

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, windows = [], [], []
            for text in batch.column(2):
                data = _bytes(text)
                words = data.split()
                counts.append(len(words))
                digests.append(_digest(words))
                hashes = word_hashes(data.decode("utf-8", "surrogatepass")) if len(words) >= window else np.empty(0, np.uint64)
                windows.append(first_windows(hashes, lengths[0], window).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(digests), pa.array(windows, pa.list_(pa.int64()))],
                names=["id", "text_key", "n_words", "sha256", "windows"],
            )

    profiles = texts.mapInArrow(profile, f"id {kind}, text_key bigint, n_words bigint, sha256 string, windows array<bigint>")
    profiles = stored(profiles.withColumn("row", F.monotonically_increasing_id()), "text-profiles")
    # Texts of the same words are counted once; whatever they share with each other goes anyway.
    groups = stored(
        profiles.where(F.col("n_words") >= window).groupBy("sha256").agg(F.min("row").alias("first"), F.count("*").alias("copies")), "equal-texts"
    )
    firsts = profiles.join(groups.select("first"), F.col("row") == F.col("first"), "left_semi")

    def repeated(counted: DataFrame) -> DataFrame:
        """Per text, those of its counted windows (row, windows) that occur again."""
        single = counted.select("row", F.explode("windows").alias("hash"))
        again = single.groupBy(F.col("hash").alias("_hash")).count().where("count > 1").drop("count")
        met = single.join(again, F.col("hash") == F.col("_hash"), "left_semi")
        return stored(met.groupBy("row").agg(F.collect_set("hash").alias("windows")), "repeated-windows")

    def from_documents(found: DataFrame) -> DataFrame:
        """The texts of ``found``, read from the documents (row, text, windows)."""
        named = found.join(profiles.select("row", F.col("id").alias("_id"), F.col("text_key").alias("_key")), "row")
        same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
        return texts.join(named, same).select("row", "text", "windows")

    def extend(length: int, longer: int):
        def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    longer_windows(word_hashes(text.as_py()), windows.values.to_numpy().view(np.uint64), length, longer, window).view(np.int64)
                    for text, windows in zip(batch.column(1), batch.column(2))
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], names=["row", "text", "windows"]
                )

        return windows

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, digests = [], []
            for text, windows in zip(batch.column(1), batch.column(2)):
                covered = covered_words(word_hashes(text.as_py()), windows.values.to_numpy().view(np.uint64), window)
                spans.append(_spans(covered))
                digests.append(_digest([word for word, gone in zip(_bytes(text).split(), covered.tolist()) if not gone]))
            ranges = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ranges, pa.array(digests)], names=["row", "removed", "kept"])

    found = repeated(firsts.select("row", "windows"))
    alive = from_documents(found)
    for length, longer in zip(lengths, lengths[1:]):
        if found.isEmpty():
            break
        # The texts still in question go along, so later joins move only those.
        extended = stored(alive.mapInArrow(extend(length, longer), "row bigint, text string, windows array<bigint>"), "longer-windows")
        found = repeated(extended.select("row", "windows"))
        alive = extended.select("row", "text").join(found, "row")
    marks = alive.mapInArrow(mark, "row bigint, removed array<struct<start: bigint, end: bigint>>, kept string")
    marks = stored(marks.dropDuplicates(["row"]), "marked-texts").withColumnRenamed("row", "_row")

    copied = profiles.select("id", "text_key", "n_words", "sha256", "row").join(
        groups.where("copies > 1").select(F.col("sha256").alias("_copied")), F.col("sha256") == F.col("_copied"), "left"
    )
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_words").alias("end")))
    is_copy = F.col("_copied").isNotNull()
    removed = F.when(is_copy, whole).otherwise(F.coalesce("removed", F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")))
    result = copied.join(marks, F.col("row") == F.col("_row"), "left").select(
        F.col("id").alias(id_column), "n_words", removed.alias("removed"),
        F.when(is_copy, _digest([])).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"), "text_key",
    )
    sizes = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return result.select(id_column, "n_words", sizes.alias("n_removed"), "removed", "kept_sha256", "text_key")


def without_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the words that ``passages``, the result of ``repeated_passages``, marks.

    Texts that lose words have the rest joined by one space; others stay as they are.
    """
    changed = passages.where("n_removed > 0").select(F.col(id_column).alias("_id"), F.col("text_key").alias("_key"), "removed").dropDuplicates(["_id", "_key"])
    same = docs[id_column].eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(docs[text_column], F.lit(""))) == F.col("_key"))
    space = r"[ \t\n\x0B\f\r]+"
    words = F.split(F.regexp_replace(F.col(text_column), f"^{space}|{space}$", ""), space)
    left = F.filter(words, lambda word, at: ~F.exists("removed", lambda span: (span["start"] <= at) & (at < span["end"])))
    return docs.join(changed, same, "left").withColumn(
        text_column, F.when(F.col("removed").isNotNull(), F.array_join(left, " ")).otherwise(F.col(text_column))
    ).select(*docs.columns)
