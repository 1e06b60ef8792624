"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks: stretches of text between block-level tags.
Features of a block's ancestors and text say how likely it is main text, and
neighbouring blocks tend to agree.  The field is trained on labelled pages and
the Viterbi path picks the blocks to keep.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 400

# Elements that start a block of their own.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead title tr ul".split()
)
# Elements whose start ends an open one of the same group.
_SIBLINGS = {t: g for g in (("li",), ("p",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}
_HIDDEN = "script|style|noscript|template|svg|textarea|iframe|button"
_NOT_MAIN_TAGS = frozenset("nav footer aside form menu dialog select fieldset head title".split())
_MAIN_TAGS = frozenset(("article", "main"))
# Names in class, id and role attributes of what surrounds an article.
_NOT_MAIN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|aside|"
    r"cookies?|consent|notice|alert|popup|modal|newsletter|subscri\w+|signup|login|comments?|commentlist|replies|reply|disqus|"
    r"respond|related|recommended|share|social|widget|toolbar|pager|pagination|complementary|contentinfo|search)(?:$|[\s_-]|\d)",
    re.IGNORECASE,
)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main|body|text)(?:$|[\s_-])", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Inside a tag, quotes count only around the value behind an equals sign.
_ATTRIBUTES = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*(?![^\s>])|(?=>)))*"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
FEATURES = (
    "always", "in article", "surrounding tag", "surrounding name", "main name", "header outside article", "list item", "table cell",
    "heading", "paragraph", "under 5 words", "5 to 15 words", "over 15 words", "mostly links", "ends a sentence", "first", "last",
)

# Weights fitted on 400 pages that mark their article; used where no page does.
_USUAL_WEIGHTS = {
    "always": -0.4, "in article": 1.5, "surrounding tag": -2.5, "surrounding name": -2.7, "list item": -0.7, "heading": 2.3,
    "paragraph": 2.6, "under 5 words": -0.3, "5 to 15 words": -0.6, "over 15 words": 0.5, "mostly links": -0.7,
    "ends a sentence": -0.5, "first": -0.6, "last": -1.4,
}
_USUAL_STEPS = ((0.1, -1.1), (-0.3, 1.3))


@dataclass
class Block:
    """One leaf block: its text, open ancestors (tag, names) and share of linked text."""

    text: str
    ancestors: tuple[tuple[str, str], ...]
    linked: float

    def in_article(self) -> bool:
        """Whether an article or main element holds the block, with nothing foreign in between."""
        for tag, names in reversed(self.ancestors):
            if tag in _MAIN_TAGS:
                return True
            if tag in _NOT_MAIN_TAGS or _NOT_MAIN_NAMES.search(names):
                return False
        return False


def leaf_blocks(page: str) -> list[Block]:
    """Split a page into blocks of visible text, white space collapsed."""
    blocks: list[Block] = []
    opened: list[tuple[str, str]] = []
    parts: list[str] = []
    links, in_link = 0, False

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(opened), min(1.0, links / len(text))))
        parts.clear()
        links = 0

    done = 0
    for match in _MARKUP.finditer(page):
        text = page[done : match.start()]
        done = match.end()
        parts.append(text)
        links += len(text) * in_link
        tag = (match[3] or "").lower()
        if tag == "a":
            in_link = not match[2]
        elif tag == "br":
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        close()
        if match[2]:
            if any(t == tag for t, _ in opened):
                while opened.pop()[0] != tag:
                    pass
        else:
            if opened and opened[-1][0] in _SIBLINGS.get(tag, ()):
                opened.pop()
            if tag != "hr" and not match[4].endswith("/"):
                names = " ".join(next(filter(None, n), "") for n in _NAMES.findall(match[4])) if "=" in match[4] else ""
                opened.append((tag, names))
    parts.append(page[done:])
    close()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block."""
    rows = []
    for place, block in enumerate(blocks):
        tags = {t for t, _ in block.ancestors}
        names = " ".join(n for t, n in block.ancestors if t not in ("html", "body"))
        own = block.ancestors[-1][0] if block.ancestors else ""
        words = block.text.count(" ") + 1
        rows.append(
            (
                1, block.in_article(), bool(tags & _NOT_MAIN_TAGS), bool(names and _NOT_MAIN_NAMES.search(names)),
                bool(names and _MAIN_NAMES.search(names)), "header" in tags and not tags & _MAIN_TAGS, "li" in tags, bool(tags & {"td", "th"}),
                own[:1] == "h" and own[1:].isdigit(), own == "p", words < 5, 5 <= words <= 15, words > 15,
                block.linked > 0.5, block.text[-1] in ".!?…\"”»", place == 0, place == len(blocks) - 1,
            )
        )
    return np.array(rows, np.float64).reshape(len(blocks), len(FEATURES))


@dataclass
class ChainField:
    """Two-label linear-chain conditional random field."""

    weights: np.ndarray  # of each feature, for main text
    steps: np.ndarray  # score of each pair of neighbouring labels

    @classmethod
    def fit(cls, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 300, rate: float = 0.1, shrink: float = 1e-3) -> ChainField:
        """Maximise the likelihood of (features, labels) sequences, all pages at once.

        Without pages the field has weights that were fitted before.
        """
        if not pages:
            return cls(np.array([_USUAL_WEIGHTS.get(name, 0.0) for name in FEATURES]), np.array(_USUAL_STEPS))
        size = max(len(y) for _, y in pages)
        inputs, labels = np.zeros((len(pages), size, len(FEATURES))), np.zeros((len(pages), size), np.int64)
        real = np.zeros((len(pages), size), bool)
        for n, (x, y) in enumerate(pages):
            inputs[n, : len(y)], labels[n, : len(y)], real[n, : len(y)] = x, y, True
        theta = np.zeros(len(FEATURES) + 4)
        mean, spread = np.zeros_like(theta), np.zeros_like(theta)
        total = real.sum()
        for turn in range(1, rounds + 1):
            steps = theta[-4:].reshape(2, 2)
            score = np.stack([np.zeros(labels.shape), inputs @ theta[:-4]], 2)
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, size):
                following = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + score[:, t]
                ahead[:, t] = np.where(real[:, t, None], following, ahead[:, t - 1])
            for t in range(size - 2, -1, -1):
                onward = score[:, t + 1] + back[:, t + 1]
                before = np.logaddexp(onward[:, :1] + steps[:, 0], onward[:, 1:] + steps[:, 1])
                back[:, t] = np.where(real[:, t + 1, None], before, 0)
            whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
            chance = np.exp(ahead[:, :, 1] + back[:, :, 1] - whole)
            gradient = np.empty_like(theta)
            gradient[:-4] = np.einsum("nt,ntf->f", (labels - chance) * real, inputs)
            both = real[:, 1:]
            for i in range(2):
                for j in range(2):
                    pair = np.exp(ahead[:, :-1, i] + steps[i, j] + score[:, 1:, j] + back[:, 1:, j] - whole)
                    seen = (labels[:, :-1] == i) & (labels[:, 1:] == j)
                    gradient[-4 + 2 * i + j] = ((seen - pair) * both).sum()
            gradient = gradient / total - shrink * theta
            mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
            theta = theta + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        return cls(theta[:-4], theta[-4:].reshape(2, 2))

    def decode(self, features: np.ndarray) -> list[bool]:
        """The most likely labels (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        other, main, origins = 0.0, 0.0, []
        for place, score in enumerate((features @ self.weights).tolist()):
            if not place:
                main = score
                continue
            origins.append((main + s10 > other + s00, main + s11 > other + s01))
            other, main = max(other + s00, main + s10), max(other + s01, main + s11) + score
        labels = [main > other] if len(features) else []
        for origin in reversed(origins):
            labels.append(origin[labels[-1]])
        return labels[::-1]


def markup_labels(pages: DataFrame, most_pages: int = TRAINING_PAGES) -> list[tuple[np.ndarray, np.ndarray]]:
    """Labelled block sequences from pages whose markup marks the article itself.

    Takes at most ``most_pages`` pages with an article or main element.  Every
    third page hides that element's feature, so that the field also learns to
    tell main text by its names, text and neighbours.
    """
    marked = pages.where(pages["html"].rlike("(?i)<(article|main)[ >]"))
    sample = marked.select("html").orderBy(F.xxhash64("html")).limit(most_pages)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [leaf_blocks(page.as_py()) for page in batch.column(0)]
            labels = [[block.in_article() for block in blocks] for blocks in found]
            features = [block_features(blocks).ravel() for blocks in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.list_(pa.float64())), pa.array(labels, pa.list_(pa.bool_()))], names=["features", "labels"]
            )

    result = []
    for n, row in enumerate(sample.mapInArrow(describe, "features array<double>, labels array<boolean>").collect()):
        features = np.array(row.features).reshape(len(row.labels), len(FEATURES))
        if n % 3 == 2:
            features[:, FEATURES.index("in article")] = 0
        if len(row.labels):
            result.append((features, np.array(row.labels, np.int64)))
    return result


def main_texts(pages: DataFrame, field: ChainField) -> DataFrame:
    """Extract the main text of every page (columns page_id, url, html).

    Returns ``page_id``, ``url``, ``text`` (kept blocks in page order, one per
    line; empty if there are none) and ``n_chars``.  A NULL or empty page has no
    text.  One row per input row; other columns are left out.
    """
    model = pages.sparkSession.sparkContext.broadcast(field)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(2):
                blocks = leaf_blocks(page.as_py() or "")
                keep = model.value.decode(block_features(blocks))
                texts.append("\n".join(b.text for b, kept in zip(blocks, keep) if kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars bigint")
