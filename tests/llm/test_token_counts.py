"""Prefix token counts against the tokenizer library itself."""

import os

import numpy as np
import pytest

from shapetally.llm.token_counts import PrefixCounter, fitting_prefix, prefix_token_counts, token_totals

# Made up for the tests: odd spacing, contractions cut short, special strings, rare scripts.
TEXTS = [
    "",
    " ",
    "The cat's toys aren't here; they'll be back, we've heard.",
    "a  b   c \n\n d\t\te \n f\n\nG  ",
    "x'll 'l 're'r    x  1234 ½²  12",
    "Ünïcode straße 漢字かな 🙂🙂 𝔘𝔫𝔦 ñandú",
    "<|endoftext|>", "!!<|endoftext|> x<|endoftext|><|endoftext|>  y <|endof",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa----------------------------------------====",
    "supercalifragilistic unbelievably indistinguishable",
]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_every_prefix_has_the_library_count(vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(vocabulary)
    counter = PrefixCounter(open(vocabulary, encoding="utf-8").read())
    for text in TEXTS:
        counts = np.cumsum(counter.steps(text), dtype=np.int64).tolist()
        expected = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
        assert counts == expected, text


def test_fitting_prefix():
    steps = np.array([1, 0, 1, -1, 1, 1], np.int8)  # counts 1 1 2 1 2 3
    assert fitting_prefix(steps, 1) == 4
    assert fitting_prefix(steps, 0) == 0
    assert fitting_prefix(steps, 9) == 6


def test_nulls_repeats_and_empty_table(spark, vocabulary):
    content = open(vocabulary, encoding="utf-8").read()
    rows = [(1, None, 5), (2, "", 5), (None, "two words", 5), (3, "ab " * 50_000, 5), (3, "ab " * 50_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, prefix_token_counts(docs, content, 10).collect()), key=str)
    long = (3, 150_000, 50_001, 29)
    assert [r[:3] for r in got if r[0] != 3] == [(1, 0, 0), (2, 0, 0), (None, 9, 2)]
    assert [r[0] for r in got].count(3) == 2 and {r for r in got if r[0] == 3} <= {long, (3, 150_000, got[2][2], got[2][3])}
    assert prefix_token_counts(docs.limit(0), content).count() == 0
    kept = prefix_token_counts(docs.where("doc_id is null"), content, keep_steps=True).first()
    assert np.frombuffer(bytes(kept.steps), np.int8).sum() == kept.n_tokens == 2


def test_totals_agree_with_prefix_counts(spark, vocabulary):
    content = open(vocabulary, encoding="utf-8").read()
    texts = [*TEXTS, None, " " * 2_000_000 + "x", "\n" * 70_000, "word" * 100_000, "a\u2003\u2003b \x1c\x1d c\x85"]
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    counter = PrefixCounter(content)
    expected = sorted((i % 9, int(counter.steps(t or "").sum(dtype=np.int64))) for i, t in enumerate(texts))
    assert sorted(map(tuple, token_totals(docs, content).collect())) == expected
    assert token_totals(docs.limit(0), content).count() == 0
