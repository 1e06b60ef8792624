"""Find personal data in texts, also where it is disguised.

Identifiers are detected in the text as it stands.  Then small transducers
rewrite look-alike letters, spelled-out digits and "at"/"dot" disguises, keeping
for every rewritten stretch where it came from.  Identifiers that only the
rewritten text shows are mapped back to the source characters and added.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind number, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
# Cyrillic and Greek letters and the Latin letters they look like.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅαοινΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhABEKMHOPCTXIJSaoivABEZHIKMNOPTYX"))
_INVISIBLE = "­​‌‍⁠﻿"


def _plain_characters() -> dict[str, str]:
    """Look-alikes, invisible characters, and width or style variants of ASCII."""
    table = _LOOKALIKES | dict.fromkeys(_INVISIBLE, "")
    for code in (*range(0x0660, 0x0E60), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        character = chr(code)
        digit = unicodedata.decimal(character, None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", character)
        if len(plain) == 1 and plain.isascii():
            table[character] = plain
    return table


_PLAIN = _plain_characters()
_DIGIT = "|".join(_DIGIT_WORDS)
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_DISGUISE = re.compile(
    # The styled letters are one range: single ones beyond U+FFFF make the class slow.
    rf"(?P<plain>(?-i:[{re.escape(''.join(c for c in _PLAIN if c <= chr(0xFFFF)))}]|[\U0001D400-\U0001D7FF]))"
    rf"|(?P<at>{_OPEN}(?:at|@){_CLOSE}|\s{{1,3}}at\s{{1,3}}(?=[\w-]+(?:\s{{1,3}}dot\s|{_OPEN}(?:dot|\.){_CLOSE}|\.\w)))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|\s{{1,3}}dot\s{{1,3}})"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=(?:{_DIGIT}|[0-9])))"
    rf"|\b(?P<digit>{_DIGIT})\b",
    re.IGNORECASE,
)

# No identifier or disguise holds one of these, so the pieces between them are independent.
_SEPARATORS = r'[,;:!?"]'


def _hint() -> str:
    """A linear-time pattern that every piece with a disguised identifier matches.

    It may match more: it only says which pieces are worth rewriting.
    """
    blank = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"
    dot = rf"(?:dot|[\[({{<][{blank}]{{0,3}}\.)"
    gap = rf"(?:dot|[{blank}\[\](){{}}<>.\-])*"
    wide = "".join(c for c in _PLAIN if c <= chr(0xFFFF))
    return "|".join([
        rf"[{wide}\x{{1D400}}-\x{{1D7FF}}]",
        rf"(?is:@.*{dot}|{dot}.*@)",
        rf"(?i:[\[({{<][{blank}]{{0,3}}(?:at|@)[{blank}]{{0,3}}[\])}}>])",
        rf"(?i:[{blank}]at[{blank}]{{1,3}}[^{blank}.]+(?:[{blank}\[({{<]{{0,7}}{dot}|\.[^{blank}]))",
        rf"(?i:(?:{_DIGIT}){gap}(?:{_DIGIT}|[0-9])|[0-9]{gap}(?:{_DIGIT})|[0-9]{gap}{dot}{gap}[0-9]|plus[{blank}]{{1,3}}[0-9])",
    ])


_HINT = _hint()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers, leftmost and non-overlapping per kind."""
    spans, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _DOMAIN.match(text, at)):
            done = match.end()
            spans.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The rewritten text, and per rewrite its place there and in the source."""
    parts, rewrites, done, length = [], [], 0, 0
    for match in _DISGUISE.finditer(text):
        kind, found = match.lastgroup, match[0]
        new = {"at": "@", "dot": ".", "plus": "+"}.get(kind)
        if new is None:
            new = _PLAIN.get(found, found) if kind == "plain" else _DIGIT_WORDS[found.casefold()]
        parts += [text[done : match.start()], new]
        length += match.start() - done
        rewrites.append((length, length + len(new), match.start(), match.end()))
        length, done = length + len(new), match.end()
    return "".join([*parts, text[done:]]), rewrites


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only after rewriting, as spans of the source text."""
    rewritten, rewrites = undisguised(text)
    if not rewrites:
        return []
    starts = [r[0] for r in rewrites]

    def source(position: int, end: bool) -> int:
        """Source offset where the character at ``position`` starts or ends."""
        n = bisect_right(starts, position) - 1
        if n < 0:
            return position + end
        _, new_end, old_start, old_end = rewrites[n]
        if position < new_end:
            return old_end if end else old_start
        return old_end + position - new_end + end

    added = []
    for start, kind, end in identifiers(rewritten):
        low, high = source(start, False), source(end - 1, True)
        if bisect_right(starts, end - 1) > bisect_right(starts, start - 1) and not any(s < high and low < e for s, _, e in plain):
            added.append((low, kind, high))
    return added


def pieces_to_rewrite(texts: pa.Array) -> dict[int, list[tuple[int, str]]]:
    """Per text number, the pieces that may hold a disguised identifier and where they start."""
    split = pc.split_pattern_regex(texts, _SEPARATORS)
    pieces, owners = split.flatten(), pc.list_parent_indices(split).to_numpy()
    ends = np.cumsum(pc.utf8_length(pieces).to_numpy().astype(np.int64) + 1)
    starts = np.concatenate([[0], ends])
    first = np.searchsorted(owners, np.arange(len(texts)))
    found: dict[int, list[tuple[int, str]]] = {}
    for n in np.flatnonzero(pc.match_substring_regex(pieces, _HINT).to_numpy(zero_copy_only=False)):
        owner = int(owners[n])
        found.setdefault(owner, []).append((int(starts[n] - starts[first[owner]]), pieces[n].as_py()))
    return found


def hidden_identifiers(pieces: list[tuple[int, str]], plain: list[Span]) -> list[Span]:
    """Disguised identifiers of a text's pieces, as spans of the whole text."""
    hidden = []
    for offset, piece in pieces:
        inside = [(s - offset, k, e - offset) for s, k, e in plain if offset <= s < offset + len(piece)]
        hidden += [(s + offset, k, e + offset) for s, k, e in disguised_identifiers(piece, inside)]
    return hidden


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find emails, IP addresses, card and phone numbers in every text.

    Returns one row per input row: the id; ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, counted in the text as it stands; ``base_sha256`` over those
    spans; ``spans``, which also holds disguised ones, as kind:start:end in code
    points; and ``n_disguised``.  NULL texts count as empty.  Other columns are
    left out.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    counts = [f"n_{k}" for k in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], batch.column(1).fill_null("")
            candidates = pieces_to_rewrite(texts)
            for n, value in enumerate(texts):
                text = value.as_py()
                plain = identifiers(text)
                hidden = hidden_identifiers(candidates.get(n, []), plain)
                number = [sum(s[1] == k for s in plain) for k in range(len(KINDS))]
                digest = hashlib.sha256(_joined(plain).encode()).hexdigest()
                rows.append((*number, digest, _joined(plain + hidden), len(hidden)))
            columns = list(zip(*rows)) if rows else [()] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["id", *counts, "base_sha256", "spans", "n_disguised"],
            )

    schema = f"id {kind}, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string, n_disguised bigint"
    return docs.select(docs[id_column], docs[text_column]).mapInArrow(find, schema).withColumnRenamed("id", id_column)
