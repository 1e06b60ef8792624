"""Exact copies against plain grouping, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from shapetally.llm.exact_copies import exact_copies, repeated_fingerprints


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return groups, best


def test_groups_match_plain_grouping(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "a", "A", "a ", "lang " * 40_000, *(f"text {i}" for i in range(60))]
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(i, "hot") for i in range(300, 700)]
    rows += [(699, "hot"), (699, "hot"), (None, "hot"), (None, "only nulls"), (None, "only nulls"), (5, "own")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, row int")
    got = exact_copies(docs.repartition(7)).collect()
    groups, best = _expected(rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    assert len(got) == len(rows)
    kept = defaultdict(int)
    for r in got:
        text = by_digest[r.text_sha256]
        assert (r.keep_id, r.group_size) == (best[text], len(groups[text]))
        kept[text] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert dict(kept) == {t: 1 for t in groups}


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("rows", [10, 3_000_000])
def test_filters_merge_without_loss(spark, rows):
    values = [(v,) for v in [5, 5, -5, 7, 2**62, 2**62, -(2**63), -(2**63), 0, 0, 0, 2**63 - 1]]
    frame = spark.createDataFrame(values, "fingerprint long").repartition(4)
    got = sorted(r[0] for r in repeated_fingerprints(frame, rows).collect())
    assert got == [-(2**63), 0, 5, 2**62]
