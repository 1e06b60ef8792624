"""Repair conversations whose turns lost their order of roles.

A repaired conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant; it may also be empty.  Turns are
kept, given the other role or deleted, and empty turns are inserted, at the
lowest total cost.

Each way to repair a conversation is a path through a graph of (turn, role
written last), and its weight is one big integer: the high digits hold the cost,
the low digits the initials of its edits, from the first on, each in a place of
its own, and zeros behind the last.  The smallest integer is the cheapest repair
and, of equally cheap ones, the first in the alphabet.  Long conversations are
solved from the end in slices, which hand on nothing but costs: two ways through
a slice differ inside it or are the same.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally.llm.tables import stored

_SPACE = " \t\n\x0b\x0c\r"
_SLICE = 64
_ROWS = 10_000

# Costs of the edits; a kept or reroled turn that is cut off costs one more.
_KEEP, _REROLE, _DELETE, _INSERT, _CUT_OFF = 0, 2, 3, 2, 1
_DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}  # in alphabetical order
_LETTERS = str.maketrans({str(digit): letter for letter, digit in _DIGITS.items()})

# What was written last, and what that leads to.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_FREE = (_USER, _USER, _ASSISTANT, _USER)  # after any of them, the role a new or changed turn takes
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {
    (_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER,
}
_NEVER = 1 << 60
# Cost of ending there: an open question gets an empty answer.
_ENDS = (0, _NEVER, _INSERT, 0)

# A turn as one character: its role's initial, then whether it must go or is cut off.
_FAULTS = ("", "blank", "duplicate", "truncated")


def _slice_values(initials: str, faults: bytes, ends: tuple[int, ...]) -> tuple[list[int], int]:
    """Smallest weight of a slice per role written before it, and the width of the letters."""
    width = 2 * len(faults)
    bits, first = 3 * width, 3 * (width - 1)
    letters = (1 << bits) - 1

    def before(edit: str, cost: int, rest: int) -> int:
        """The weight of ``rest`` with one more edit in front: its letters move on by a digit."""
        tail = rest & letters
        return rest - tail + (cost << bits) + (_DIGITS[edit] << first) + (tail >> 3)

    best = [cost << bits for cost in ends]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        taken, more = [], _CUT_OFF if _FAULTS[fault] == "truncated" else 0
        for last in range(4):
            ways = [before("D", _DELETE, best[last])]
            if _FAULTS[fault] in ("", "truncated"):
                ways.append(before("R", _REROLE + more, best[_FREE[last]]))
                if (last, initial) in _KEPT:
                    ways.append(before("K", _KEEP + more, best[_KEPT[last, initial]]))
            taken.append(min(ways))
        # Two new turns in a row never pay: leaving both out keeps the order of roles.
        best = [min(taken[last], before("I", _INSERT, taken[_FREE[last]])) for last in range(4)]
    return best, width


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and edit initials of the cheapest repair.

    ``initials`` holds one character per turn and ``faults`` one number: 0 for
    none, 1 for a blank turn, 2 for a duplicate, 3 for one that is cut off.
    """
    slices, ends = [], _ENDS
    for start in reversed(range(0, len(faults), _SLICE)):
        values, width = _slice_values(initials[start : start + _SLICE], faults[start : start + _SLICE], ends)
        slices.append((start, values, width))
        ends = tuple(value >> 3 * width for value in values)
    audit, last = [], _NOTHING
    for start, values, width in reversed(slices):
        edits = f"{values[last] & ((1 << 3 * width) - 1):0{width}o}".rstrip("0").translate(_LETTERS)
        audit.append(edits)
        for edit in edits:
            if edit in "IR":
                last = _FREE[last]
            elif edit == "K":
                last = _KEPT[last, initials[start]]
            start += edit != "I"
    return ends[_NOTHING], "".join(audit) + ("I" if last == _USER else "")


@dataclass
class _Conversation:
    """What is known of a conversation while its turns stream by: some ten bytes a turn."""

    conv_id: object
    initials: list[str] = field(default_factory=list)
    faults: bytearray = field(default_factory=bytearray)
    rows: array = field(default_factory=lambda: array("q"))
    turns: int = 0  # distinct numbers
    lowest: int | None = None
    highest: int | None = None

    def add(self, turn: int | None, initial: str, fault: int, row: int) -> None:
        if turn is not None and turn != self.highest:
            self.turns += 1
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest = turn
        self.initials.append(initial or " ")
        self.faults.append(fault)
        self.rows.append(row)

    def records(self) -> Iterator[tuple]:
        """One summary, then one record per edit."""
        initials, faults = "".join(self.initials), bytes(self.faults)
        cost, audit = cheapest_edits(initials, faults)
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.turns
        illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))
        yield self.conv_id, 0, audit, None, None, [gaps, *(faults.count(n) for n in (1, 2, 3)), illegal, cost]
        at, last = 0, _NOTHING
        for place, edit in enumerate(audit, 1):
            role = row = None
            if edit in "IR":
                last = _FREE[last]
                role = _ROLES[last]
            elif edit == "K":
                last = _KEPT[last, initials[at]]
            if edit != "I":
                row, at = self.rows[at], at + 1
            yield self.conv_id, place, edit, role, row, None


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Records of each conversation; its turns follow each other, in order."""
    current = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield from current.records()
                current = _Conversation(conv_id)
            current.add(*turn)
    if current is not None:
        yield from current.records()


@dataclass(frozen=True)
class Repair:
    """``audits``: one row per conversation that has turns; ``turns``: the repaired turns."""

    audits: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find each conversation's faults and repair it (columns conv_id, turn, role, text).

    Turns follow ``turn``, NULL first, then role and text.  Each turn has one
    fault at most: ``blank``, ``duplicate`` (role and text of an earlier turn) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``).  ``audits`` counts
    them, with ``gaps`` (turn numbers that are missing), ``illegal`` (neighbours
    whose roles cannot follow each other), ``cost`` and ``audit``, the initials
    of the edits (Keep, Rerole, Delete, Insert) in order.  ``turns`` holds
    conv_id, ``place`` (increasing), ``edit``, role and text.  Roles are told by
    their initial.  NULL roles and texts count as empty, a NULL conv_id is one
    conversation, and other columns are left out.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    seen = F.rtrim(text, F.lit(_SPACE))
    rows = stored(
        turns.select(
            "conv_id", turns["turn"].cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
            F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(text, 256)).alias("digest"),
            F.when(seen == "", 1).when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0).alias("fault"),
        ),
        "conversation-turns",
    )
    # The first turn with a role and text stays.  Minima combine before the shuffle.
    order = F.struct(F.col("turn").isNotNull(), "turn", "row")
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min(order).alias("first"), F.count("*").alias("copies"))
    firsts = firsts.where("copies > 1").select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    later = F.coalesce(F.col("row") != F.col("first.row"), F.lit(False)) & (F.col("fault") != 1)
    marked = rows.drop("text").join(firsts, same, "left").withColumn("fault", F.when(later, 2).otherwise(F.col("fault")))
    in_order = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "row")

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place bigint, edit string, role string, row bigint, counts array<bigint>"

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, records = ["conv_id", "place", "edit", "role", "row", "counts"], []
        types = [None, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64())]

        def batch(ids: pa.DataType) -> pa.RecordBatch:
            columns = zip(*records)
            return pa.RecordBatch.from_arrays([pa.array(c, t or ids) for c, t in zip(columns, types)], names=names)

        first = next(batches, None)
        if first is None:
            return
        ids = first.schema.types[0]
        for record in _grouped(b for part in ([first], batches) for b in part):
            records.append(record)
            if len(records) == _ROWS:
                yield batch(ids)
                records.clear()
        if records:
            yield batch(ids)

    edits = stored(in_order.select("conv_id", "turn", F.left("role", F.lit(1)), "fault", "row").mapInArrow(edit, schema), "conversation-edits")
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    audits = edits.where("place = 0").select(
        "conv_id", *[F.col("counts")[n].alias(name) for n, name in enumerate(names)], F.col("edit").alias("audit")
    )
    originals = rows.select(F.col("row").alias("_row"), F.col("role").alias("_role"), "text")
    repaired = edits.where("place > 0 and edit <> 'D'").join(originals, F.col("row") == F.col("_row"), "left").select(
        "conv_id", "place", "edit", F.coalesce("role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repair(audits, repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` turns, joined by line ends (conv_id, place, role, text)."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(*(column.to_pylist() for column in batch.columns)):
                if state is not None and conv_id == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256()
                state.update(line.encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.types[0]), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.types[0]), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return in_order.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(digest, f"conv_id {kind}, sha256 string")


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each of ``conversations`` (conv_id), also those without turns.

    Holds the columns of ``Repair.audits``, zero or empty without turns, and
    ``repaired_sha256``, the digest of the repaired turns.
    """
    repair = repair_conversations(turns)
    digests = conversation_digests(repair.turns)
    empty = hashlib.sha256().hexdigest()
    named = conversations.select("conv_id").distinct()
    for part in (repair.audits, digests):
        part = part.withColumnRenamed("conv_id", "_conv")
        named = named.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    counts = [c for c in repair.audits.columns if c not in ("conv_id", "audit")]
    return named.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.lit(empty)).alias("repaired_sha256"),
    )
