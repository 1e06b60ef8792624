"""Personal data: spans against plain patterns, disguises mapped to the source.

All identifiers are made up for the tests.
"""

import random
import re

import pyarrow as pa

from shapetally.llm.personal_data import (
    KINDS,
    _luhn,
    disguised_identifiers,
    hidden_identifiers,
    identifiers,
    personal_data,
    pieces_to_rewrite,
)


def _plain(text):
    """The patterns applied one by one, as defined."""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        spans += [(m.start(), 1, m.end())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        spans += [(m.start(), 2, m.end())] if 12 <= len(digits) <= 19 and _luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        spans += [(m.start(), 3, m.end())] if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
    return sorted(spans)


def test_spans_match_the_patterns():
    rng = random.Random(9)
    pieces = ["a.b@c.de", "@", "x@y", ".", "..", "1.2.3.4", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "-", " ", "+1 (555) 010-9999", "+", "é", "7", "a@b.c@d.e"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 9)))
        assert identifiers(text) == _plain(text), text


def test_disguises_map_back():
    cases = {
        "mail jo.doe [at] mail (dot) example [dot] org now": "jo.doe [at] mail (dot) example [dot] org",
        "jo at example dot org": "jo at example dot org",
        "ask jо@exаmple.org today": "jо@exаmple.org",  # Cyrillic letters
        "card four one one one 1111 1111 one one one one": "four one one one 1111 1111 one one one one",
        "call plus one five five five 010 nine nine nine nine!": "plus one five five five 010 nine nine nine nine",
        "at １２７.0.0.１ there": "１２７.0.0.１",
    }
    for text, hidden in cases.items():
        found = disguised_identifiers(text, identifiers(text))
        assert hidden in [text[s:e] for s, _, e in found], text
    for text in ("look at the one dot there", "one two three", "we met at noon", "jo@example.org or one"):
        assert disguised_identifiers(text, identifiers(text)) == []


def test_piecewise_search_finds_what_a_whole_scan_finds():
    rng = random.Random(4)
    pieces = [
        "jo", " at ", " AT\u00a0", "[at]", " ( @ ) ", "@", " dot ", "(.)", "{dot}", ".", "example", "org", ", ", "; ", "!", "\n", " ", "-", "é",
        "\u0430", "１", "\u200b", "𝟕", "one", "Two ", "three ", "nine", "ſix", "oh ", "plus ", "+", "12", "4111", "1111", "0", "127", "(555)",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 24))) for _ in range(10_000)]
    texts += ["four one one one 1111 1111 1111 one one one one", "call plus 1 555 010 9999 now", "127 dot 0 dot 0 dot 1, 10 (.) 0 (.) 0 (.) 7"]
    candidates, found = pieces_to_rewrite(pa.array(texts)), 0
    for n, text in enumerate(texts):
        plain = identifiers(text)
        whole = sorted(disguised_identifiers(text, plain))
        assert sorted(hidden_identifiers(candidates.get(n, []), plain)) == whole, text
        found += len(whole)
    assert found > 300


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "a@b.cd"), (2, "1" * 200_000), (3, "jo [at] b.cd and a@b.cd")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, spans int")
    got = personal_data(docs).collect()
    assert len(got) == 5 and sum(r.n_email for r in got) == 2
    assert [r.spans for r in got if r.doc_id == 3] == ["email:0:12,email:17:23"]
    assert personal_data(docs.limit(0)).count() == 0 and len(KINDS) == 4
