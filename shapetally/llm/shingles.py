"""Hashed word shingles of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_PIECE = 1 << 20
_RANDOM = np.random.default_rng(20_240_607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION_STEP = np.uint64(0x9E3779B97F4A7C15)
_ORDER_CODES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    codes = _BYTE_CODES[data[word]] * _mix(within.astype(np.uint64) * _POSITION_STEP + np.uint64(1))
    return _mix(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word; words are runs without ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= _PIECE:
        return _piece_hashes(data)
    parts, start = [], 0
    while start < len(data):  # cut long texts behind white space, to bound memory
        end = min(start + _PIECE, len(data))
        while end < len(data) and not (data[end - 1] == 32 or 9 <= data[end - 1] <= 13):
            end += 1
        parts.append(_piece_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def shingle_set(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A shorter text counts as one shingle, a text without words as none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _ORDER_CODES[k]
    return np.unique(_mix(total + np.uint64(size)))
