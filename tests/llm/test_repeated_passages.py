"""Repeated passages against a count of all windows in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from shapetally.llm import repeated_passages as passages
from shapetally.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, windows string, row string"


def by_counting(texts: list[str | None], window: int) -> list[tuple]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    starts = [[tuple(words[i : i + window]) for i in range(len(words) - window + 1)] for words in split]
    counts = Counter(run for runs in starts for run in runs)
    out = []
    for words, runs in zip(split, starts):
        gone = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(window)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        out.append((len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    words = [f"w{n}" for n in range(300)] + ["é x", "\U0001f600"]
    text = lambda n: draw.choices(words, k=n)
    shared, long = text(60), text(400)
    out = [" ".join(text(draw.randint(0, 120))) for _ in range(20)]
    for size in (34, 35, 36, 60):  # the shared passage, too short in the first text
        out.append(" ".join([*text(20), *shared[:size], *text(20)]))
    near = long.copy()
    for at in (50, 84, 120, 300):
        near[at] = "changed"
    out += [" ".join(long), "\n".join(near), " ".join(near[100:200])]
    out += ["same " * 36, "same " * 35, " ".join(text(10) * 8)]  # repeats within a text
    copy = " ".join(text(50))
    out += [copy, copy.replace(" ", " \t"), "short copy", "short copy", None, "", " \n", " ".join([copy, *text(5)])]
    return out + [" ".join(text(30_000))]


@pytest.mark.parametrize("window", [35, 7, 70])
def test_removed_words_equal_a_count_of_all_windows(spark, window):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "odd", "odd") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = passages.repeated_passages(docs, window)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()}
    want = by_counting(texts, window)
    assert got == {i: row[:3] for i, row in enumerate(want)}
    rest = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert all(rest[i] == (row[3] if row[1] else texts[i]) for i, row in enumerate(want))


def test_stand_ins_do_not_depend_on_pieces(monkeypatch):
    words = word_hashes(" ".join(random.Random(1).choices("abcdef", k=500)))
    whole = passages.stand_ins(words, 9, 35)[0]
    monkeypatch.setattr(passages, "_WORDS_AT_ONCE", 50)
    assert np.array_equal(whole, passages.stand_ins(words, 9, 35)[0])


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, "x " + text, "", ""), (None, None, "", "")], SCHEMA)
    got = sorted((r.n_words, r.n_removed) for r in passages.repeated_passages(docs).collect())
    assert got == [(0, 0), (40, 40), (40, 40), (41, 40)]
    assert passages.repeated_passages(docs.limit(0)).count() == 0
