"""Group spelling variants: words one slip apart, led to the common form.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Then their multisets of letters, seen as binary vectors with a place
for every letter and occurrence, differ in two places at most.  The places are
dealt into parts, and every choice of parts that leaves two out gives a
signature: near words agree on at least one.  Signatures meet in an equi-join,
which also asks that the words agree around one of three pieces, since one slip
leaves two of them alone.  Words that meet are then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally.llm.tables import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
COMMON = 10  # how many times as frequent the form of a word is, at least
PARTS = 3
_DISTANCE = 2
_PIECES = 3
_COUNTED_WORDS = 1_000_000


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, text_column: str = "text") -> DataFrame:
    """How often each word of ``least_length`` letters or more occurs (word, n).

    Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in
    lower case.  A NULL text has none.
    """
    words = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Bytes change the case of A to Z only.
                    seen.update(words.findall(text.as_buffer().to_pybytes().lower().decode("utf-8", "surrogatepass")))
                    if len(seen) > _COUNTED_WORDS:
                        yield counted()
        yield counted()

    return docs.select(text_column).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Signatures:
    """Signatures of letter multisets: near words share at least one."""

    def __init__(self, parts: int = PARTS):
        if parts <= _DISTANCE:
            raise ValueError(f"at least {_DISTANCE + 1} parts are needed")
        self.parts = parts
        self._kept = list(combinations(range(parts), parts - _DISTANCE))
        self._places: dict[tuple[str, int], tuple[int, int]] = {}

    def _place(self, letter: str, occurrence: int) -> tuple[int, int]:
        """Part and code of a place in the vector."""
        key = (letter, occurrence)
        if key not in self._places:
            code = xxhash.xxh3_64_intdigest(f"{occurrence}{letter}".encode())
            self._places[key] = (code % self.parts, code)
        return self._places[key]

    def of(self, word: str) -> list[int]:
        sums = [0] * self.parts
        for letter, count in Counter(word).items():
            for occurrence in range(count):
                part, code = self._place(letter, occurrence)
                sums[part] += code
        return [hash((number, *(sums[part] for part in kept))) for number, kept in enumerate(self._kept)]

    def keys(self, word: str, longer: bool) -> list[int]:
        """Join keys: a signature with the letters around each piece.

        With ``longer`` the word is cut as the longer one of a pair, whose
        piece holds one letter more.
        """
        length = len(word) - longer
        ends = [length * n // _PIECES for n in range(_PIECES + 1)]
        around = [
            xxhash.xxh3_64_intdigest(f"{length} {piece} {word[:start]} {word[end + longer:]}".encode())
            for piece, (start, end) in enumerate(zip(ends, ends[1:]))
        ]
        return [hash((signature, rest)) for signature in self.of(word) for rest in around]


def near_words(counts: DataFrame, parts: int = PARTS) -> DataFrame:
    """All pairs of near words in both directions (word, n, other, other_n), from columns word and n."""
    signatures = Signatures(parts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            cut = [pa.array([signatures.keys(w, longer) for w in words], pa.list_(pa.int64())) for longer in (False, True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *cut], names=["word", "n", "whole", "longer"])

    keyed = stored(counts.select("word", "n").mapInArrow(sign, "word string, n bigint, whole array<bigint>, longer array<bigint>"), "word-signatures")
    one = keyed.select(F.explode("whole").alias("key"), "word", "n")
    two = one.withColumn("long", F.lit(False)).union(keyed.select(F.explode("longer"), "word", "n", F.lit(True)))
    two = two.select(F.col("key").alias("_key"), F.col("word").alias("other"), F.col("n").alias("other_n"), "long")
    # Words of equal length meet twice, so only one of the two counts.
    meets = (F.col("key") == F.col("_key")) & (F.col("long") | (F.col("word") < F.col("other")))
    near = one.join(two, meets & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n").distinct()
    return near.union(near.select("other", "other_n", "word", "n"))


def spelling_variants(
    docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, common: int = COMMON, text_column: str = "text"
) -> DataFrame:
    """Every word with its near words and the common spelling it belongs to.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form`` and
    ``form_n``, the most frequent near word if it is ``common`` times as
    frequent (of equals the first in code-point order), and ``root``, the last
    word that forms lead to, or the word itself.  Words shorter than
    ``least_length`` or rarer than ``least_count`` are left out.
    """
    counts = stored(word_counts(docs, least_length, text_column).where(F.col("n") >= least_count), "word-counts")
    leads = F.when(F.col("other_n") >= common * F.col("n"), F.struct((-F.col("other_n")).alias("rank"), "other"))
    found = near_words(counts).groupBy(F.col("word").alias("_word")).agg(F.count("*").alias("n_near"), F.min(leads).alias("lead"))
    words = stored(
        counts.join(found, F.col("word") == F.col("_word"), "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("lead.other").alias("form"), (-F.col("lead.rank")).alias("form_n")
        ),
        "word-forms",
    )
    # Each step leads to a word ``common`` times as frequent, so chains are short; every pass doubles their reach.
    most = words.agg(F.max("n")).first()[0] or 0
    roots, reach = words.where("form is not null").select("word", F.col("form").alias("root")), 1
    while common > 1 and least_count * common ** (reach + 1) <= most:
        onward = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        roots = stored(roots.join(onward, F.col("root") == F.col("_word"), "left").select("word", F.coalesce("_root", "root").alias("root")), "word-roots")
        reach *= 2
    return words.join(roots.withColumnRenamed("word", "_word"), F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
