"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from shapetally.llm.spelling_variants import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def by_comparison(texts: list[str | None]) -> set[tuple]:
    letters = "".join(map(chr, range(0xC0, 0x100)))
    counts = Counter()
    for text in texts:
        for run in re.findall(f"[A-Za-z{letters}]+", text or ""):
            counts["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form = {}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    for word, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(close[word]), counts.get(form[word])))
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    # Made-up words of few letters, so many are near each other, at very different frequencies.
    words = ["".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(250)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) ** 1.5 for i in range(250)], k=2000)) for _ in range(10)]
    # A chain: each spelling is ten times as frequent as the one before.
    chain = ["chained", "chainedx", "chainedxy", "chainedxyz"]
    texts += [f"{word.title()}, " * 2 * 10**power for power, word in enumerate(chain)]
    texts += [None, "", "éÉ×÷ÿÀÀ éÉ×÷ÿÀÀ Éé×÷ÿÀÀ", "shortx shortx", "onlyonce", "tail-end" * 3, texts[0]]
    docs = spark.createDataFrame([(i, t, "odd", "odd") for i, t in enumerate(texts)], SCHEMA)
    out = [tuple(r) for r in spelling_variants(docs).collect()]
    want = by_comparison(texts)
    assert len(out) == len(want) and set(out) == want
    assert ("chained", "chainedx", "chainedxyz", 2, 1, 20) in want


def test_every_single_slip_is_found(spark):
    word = "abcabcdd"
    slips = {word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) for c in ("", "a", "z")} - {word}
    slips = {s for s in slips if near(s, word)}
    rows = spark.createDataFrame([(w, 1) for w in [word, *slips]], "word string, n long")
    assert {r.other for r in near_words(rows, parts=4).where(f"word = '{word}'").collect()} == slips


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
