"""Exact token counts of every prefix of a text, for a byte-level BPE vocabulary.

A prefix's encoding ends in exactly one token whose left neighbour is the last
token of a shorter prefix.  So one pass over a word finds the count of each of
its prefixes: take the token that ends here and fits behind the encoding that
ends where it starts, and add one.  Words repeat, so their results are kept
and a text only joins them.  The stored steps answer "how many tokens are the
first n characters" and "how much text fits into k tokens" without encoding
anything again.

Where only the totals of whole texts are needed, ``token_totals`` takes them
from a compiled encoder of the same vocabulary.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

_SPACE = "\t-\r \x85\xa0  -     　"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CACHED_WORDS = 400_000
_CACHED_PAIRS = 400_000
_CACHED_LENGTH = 64
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _ranges(major: str, last: int) -> str:
    """Character-class ranges of one major Unicode category up to ``last``."""
    parts, start = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code))[0] == major
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            parts.append(f"{re.escape(chr(start))}-{re.escape(chr(code - 1))}")
            start = None
    return "".join(parts)


def _word_pattern(last: int) -> re.Pattern:
    """The vocabulary's split pattern over characters up to ``last``."""
    letters, numbers = _ranges("L", last), _ranges("N", last)
    return re.compile(
        "|".join(_CONTRACTIONS)
        + f"| ?[{letters}]+| ?[{numbers}]+| ?[^{_SPACE}{letters}{numbers}]+"
        + f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-ins of the 256 bytes in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Chunks(dict):
    """Prefix steps of text between two blanks, with the blank before it."""

    def __init__(self, counter: PrefixCounter):
        super().__init__()
        self._counter = counter

    def of(self, text: str) -> bytes:
        return b"".join(map(self._counter.__getitem__, self._counter.split(text)))

    def __missing__(self, chunk: str) -> bytes:
        steps = self.of(f" {chunk}")
        if len(chunk) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[chunk] = steps
        return steps


class PrefixCounter(dict):
    """Maps a word to its prefix steps: per character, the change in tokens.

    ``steps(text)`` gives the same for a whole text; its running sum is the
    exact token count of every prefix.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        alphabet = _byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        self._rank: dict[tuple[bytes, bytes], int] = {}
        self._made: dict[bytes, tuple[int, bytes, bytes]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self._rank[left, right] = rank
            self._made[left + right] = (rank, left, right)
        self._tokens = {bytes([b]) for b in range(256)} | self._made.keys()
        self._longest = max(map(len, self._tokens))
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._usual: dict[tuple[bytes, int], int] = {}
        self._basic = _word_pattern(0xFFFF)
        self._full: re.Pattern | None = None
        self.split = self._basic.findall
        self._chunks = _Chunks(self)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self._special = re.compile("|".join(map(re.escape, special))) if special else None

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when encoded side by side.

        Undo the merges that made them, latest first.  If the pair at the
        border could have merged before the merge just undone, it would have.
        """
        pair, limit = (left, right), sys.maxsize
        while self._rank.get((left, right), limit) >= limit:
            ours, theirs = self._made.get(left), self._made.get(right)
            if ours is None and theirs is None:
                break
            if theirs is None or (ours is not None and ours[0] > theirs[0]):
                limit, left = ours[0], ours[2]
            else:  # of equal merges the left one goes first
                limit, right = theirs[0] + 1, theirs[1]
        else:
            self._fits[pair] = False
            return False
        self._fits[pair] = True
        return True

    def _byte_steps(self, data: bytes) -> bytearray:
        """Per byte of one word, the change in its prefix's token count."""
        tokens, fits, usual, follows = self._tokens, self._fits, self._usual, self._follows
        if len(fits) > _CACHED_PAIRS:
            fits.clear()
            usual.clear()
        steps, counts, last, previous, before = bytearray(), [0], [b""], b"", 0
        for end, byte in enumerate(data, 1):
            # Exactly one token fits here; try the length seen after the same
            # token and byte first, then every other one.
            seen = (previous, byte)
            size = usual.get(seen, 1)
            start = end - size if size <= end else end - 1
            token = data[start:end]
            pair = (last[start], token)
            if token not in tokens or (start and not (fits[pair] if pair in fits else follows(*pair))):
                for start in range(max(0, end - self._longest), end):
                    token = data[start:end]
                    if token in tokens:
                        pair = (last[start], token)
                        if not start or (fits[pair] if pair in fits else follows(*pair)):
                            break
                usual[seen] = end - start
            previous = token
            last.append(token)
            count = counts[start] + 1
            counts.append(count)
            steps.append((count - before) & 255)
            before = count
        return steps

    def __missing__(self, word: str) -> bytes:
        data = word.encode("utf-8", "surrogatepass")
        steps = self._byte_steps(data)
        if len(data) != len(word):
            changes = np.frombuffer(steps, np.int8)
            starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            steps = np.add.reduceat(changes, starts, dtype=np.int8).tobytes()
        if word in _CONTRACTIONS and len(word) == 3:
            total = sum(np.frombuffer(steps, np.int8).tolist())
            steps = bytes([1, 1, (total - 2) & 255])  # cut short, it is a quote and a letter
        steps = bytes(steps)
        if len(word) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = steps
        return steps

    def _plain_steps(self, text: str) -> np.ndarray:
        """Prefix steps of a text without special tokens."""
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        space = data <= 32
        wide = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)) | (data >= 0xF0)
        if not (space[1:] & space[:-1]).any() and not wide.any():
            # Only single white space: every blank starts a new word.
            first, *rest = text.split(" ")
            return np.frombuffer(b"".join([self._chunks.of(first), *map(self._chunks.__getitem__, rest)]), np.int8)
        pattern = self._basic
        if (data >= 0xF0).any():
            pattern = self._full = self._full or _word_pattern(sys.maxunicode)
        words = pattern.findall(text)
        steps, at = np.frombuffer(bytearray().join(map(self.__getitem__, words)), np.int8), 0
        for word, after in zip(words, words[1:]):
            # A prefix that ends inside white space takes the whole run as one
            # word, while the full text gives the run's last character away.
            at += len(word)
            if word.isspace() and after[0].isspace():
                change = self._total(word + after[0]) - self._total(word)
                if at + 1 < len(steps):
                    steps[at + 1] += steps[at] - change
                steps[at] = change
        return steps

    def _total(self, word: str) -> int:
        return int(np.frombuffer(self[word], np.int8).sum(dtype=np.int64))

    def steps(self, text: str) -> np.ndarray:
        """Per character, by how much the token count of the prefix changes."""
        if self._special is None or not (marks := list(self._special.finditer(text))):
            return self._plain_steps(text)
        parts, at = [], 0
        for mark in marks:
            # Until its last character a special token reads as ordinary text.
            before = self._plain_steps(text[at : mark.end() - 1])
            plain = self._plain_steps(text[at : mark.start()])
            closing = int(plain.sum(dtype=np.int64)) + 1 - int(before.sum(dtype=np.int64))
            parts += [before, np.array([closing], np.int8)]
            at = mark.end()
        return np.concatenate([*parts, self._plain_steps(text[at:])])


@lru_cache(maxsize=1)
def shared_counter(tokenizer_json: str) -> PrefixCounter:
    """This process's counter: later tasks find the words that earlier ones met."""
    return PrefixCounter(tokenizer_json)


def fitting_prefix(steps: np.ndarray, limit: int) -> int:
    """Length of the longest prefix with at most ``limit`` tokens."""
    within = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= limit)
    return int(within[-1]) + 1 if len(within) else 0


def prefix_token_counts(
    docs: DataFrame,
    tokenizer_json: str,
    limit: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_steps: bool = False,
) -> DataFrame:
    """Count the tokens of each text and find the longest prefix within ``limit``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``fitting_chars``; with
    ``keep_steps`` also ``steps``, one signed byte per character whose running
    sum is the token count of every prefix.  NULL texts count as empty: no
    bytes, no tokens.  One row per input row; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_column].dataType.simpleString()
    extra = ", steps binary" if keep_steps else ""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, last = shared_counter(shared.value), None
        for batch in batches:
            sizes, totals, fitting, kept = [], [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                if text != last:  # copies of a text often follow each other
                    steps, last = counter.steps(text), text
                    total = int(steps.sum(dtype=np.int64))
                sizes.append(len(text) if text.isascii() else len(text.encode()))
                totals.append(total)
                fitting.append(len(text) if total <= limit else fitting_prefix(steps, limit))
                if keep_steps:
                    kept.append(steps.tobytes())
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, totals, fitting))]
            names = ["id", "n_bytes", "n_tokens", "fitting_chars"]
            if keep_steps:
                columns, names = [*columns, pa.array(kept, pa.binary())], [*names, "steps"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    counted = docs.select(docs[id_column], docs[text_column]).mapInArrow(
        count, f"id {id_type}, n_bytes bigint, n_tokens bigint, fitting_chars bigint{extra}"
    )
    return counted.withColumnRenamed("id", id_column)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """This process's compiled encoder of a byte-level BPE tokenizer file."""
    spec = json.loads(tokenizer_json)
    alphabet = _byte_alphabet()
    ranks = {bytes([b]): b for b in range(256)}
    for rank, merge in enumerate(spec["model"]["merges"], 256):
        token = merge.replace(" ", "") if isinstance(merge, str) else "".join(merge)
        ranks.setdefault(bytes(alphabet[c] for c in token), rank)
    special = {t["content"]: len(ranks) + i for i, t in enumerate(spec.get("added_tokens", []))}
    return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_totals(
    docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count the tokens of each whole text: the id and ``n_tokens``, as ``prefix_token_counts`` has them.

    NULL texts count as empty.  One row per input row; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_column].dataType.simpleString()

    def total(text: str) -> int:
        try:
            return len(shared_encoder(shared.value).encode(text, allowed_special="all"))
        except ValueError:  # its split pattern gives up on very long white space
            return int(shared_counter(shared.value).steps(text).sum(dtype=np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = pa.array((total(text.as_py() or "") for text in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), totals], names=["id", "n_tokens"])

    counted = docs.select(docs[id_column], docs[text_column]).mapInArrow(count, f"id {id_type}, n_tokens bigint")
    return counted.withColumnRenamed("id", id_column)
