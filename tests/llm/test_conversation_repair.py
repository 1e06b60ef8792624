"""Conversation repair against a search over all cheap edit sequences."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from shapetally.llm.conversation_repair import cheapest_edits, conversation_audits

SCHEMA = "conv_id long, turn long, role string, text string, place string, _conv string"
EMPTY = hashlib.sha256(b"").hexdigest()


def by_search(initials: str, faults: bytes) -> tuple[int, str]:
    """Cheapest and first edits, by trying everything at growing cost."""
    found = []

    def extend(at: int, written: str, audit: str, cost: int, limit: int) -> None:
        if cost > limit or not re.fullmatch("s?(ua)*u?", written):
            return
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", written):
            found.append((cost, audit))
        if len(audit) < 2 * len(initials) + 2:
            for role in "ua":
                extend(at, written + role, audit + "I", cost + 2, limit)
        if at < len(initials):
            extend(at + 1, written, audit + "D", cost + 3, limit)
            if faults[at] in (0, 3):
                more = faults[at] == 3
                extend(at + 1, written + initials[at], audit + "K", cost + more, limit)
                for role in "ua":
                    extend(at + 1, written + role, audit + "R", cost + 2 + more, limit)

    for limit in itertools.count():
        extend(0, "", "", 0, limit)
        if found:
            return min(found)


def test_edits_are_the_cheapest_and_first():
    for length in range(4):
        for initials in itertools.product("suax", repeat=length):
            for faults in itertools.product((0, 1, 3), repeat=length):
                assert cheapest_edits("".join(initials), bytes(faults)) == by_search("".join(initials), bytes(faults))


def test_slices_change_nothing(monkeypatch):
    draw = random.Random(5)
    cases = [("".join(draw.choices("suax", [1, 6, 6, 1], k=n)), bytes(draw.choices((0, 1, 2, 3), [8, 1, 1, 2], k=n))) for n in range(0, 60, 3)]
    whole = [cheapest_edits(*case) for case in cases]
    monkeypatch.setattr("shapetally.llm.conversation_repair._SLICE", 3)
    assert [cheapest_edits(*case) for case in cases] == whole


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    # Made-up chat turns, each conversation with other faults.
    rows = [
        (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 5, "assistant", "So"),
        (3, 2, "assistant", " \n"), (3, None, "user", "Hm."),
        (4, 1, None, None), (None, 1, "user", "é!"), (None, 2, "assistant", "x" * 100_000 + "."),
        (5, 1, "user", "A."), (5, 2, "user", "B."),
    ]
    turns = spark.createDataFrame([(*row, "odd", "odd") for row in rows], SCHEMA)
    ids = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 5, 6, None, 1)], "conv_id long")
    out = {r[0]: tuple(r)[1:] for r in conversation_audits(turns, ids).collect()}
    assert out == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Why?", "assistant:So.")),
        2: (3, 0, 1, 1, 1, 4, "KDK", digest("user:Why?", "assistant:So")),
        3: (0, 1, 0, 0, 0, 5, "KDI", digest("user:Hm.", "assistant:")),
        4: (0, 1, 0, 0, 0, 3, "D", EMPTY),
        5: (0, 0, 0, 0, 1, 2, "KR", digest("user:A.", "assistant:B.")),
        6: (0, 0, 0, 0, 0, 0, "", EMPTY),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:é!", "assistant:" + "x" * 100_000 + ".")),
    }


def test_one_long_conversation(spark):
    turns = spark.range(30_000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    row = conversation_audits(turns, turns).first()
    assert row.audit == "K" * 30_000 and row.cost == 0
    assert row.repaired_sha256 == digest(*(f"{'assistant' if n % 2 else 'user'}:Turn {n}." for n in range(30_000)))


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_audits(turns, turns).count() == 0
