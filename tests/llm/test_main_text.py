"""Main text of pages made up for the tests, and of the sample pages."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapetally.llm.main_text import FEATURES, ChainField, leaf_blocks, main_texts, markup_labels

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies on this site.</div>%s<!-- <p>gone</p> -->
<aside><p>Read these other stories today.</p></aside><form><label>Mail</label><input></form>
<footer>&copy; 2024</footer></body></html>"""
ARTICLE = """<h1>A  title</h1><p><b>First line<br>goes &amp; on.<br><p>Second paragraph is a longer one, with an
&eacute; in it and enough words to look like prose.</p><div class="comments"><p>Nice post, thanks for it!</p></div>"""
TEXT = "A title\nFirst line goes & on.\nSecond paragraph is a longer one, with an é in it and enough words to look like prose."


@pytest.fixture(scope="module")
def field(spark, data_dir):
    return ChainField.fit(markup_labels(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")))


def test_layouts_and_odd_pages(spark, field):
    rows = [
        (1, "u", PAGE % f"<article>{ARTICLE}</article>"), (1, "u", PAGE % f"<main>{ARTICLE}</main>"), (2, None, None), (3, "", ""),
        (None, "u", PAGE % ""), (4, "u", "<p>" * 5000 + "deep"), (5, "u", "<nav>" + "<li><a href=x>y</a>" * 30_000),
    ]
    got = main_texts(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int"), field).collect()
    assert len(got) == len(rows)
    assert [r.text for r in got if r.page_id == 1] == [TEXT, TEXT]
    assert {r.text for r in got if r.page_id in (None, 2, 3, 5)} == {""}
    assert all(r.n_chars == len(r.text) for r in got)


def test_sample_pages_yield_their_article(spark, data_dir, field):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for row in main_texts(pages, field).collect():
        article = re.search("<article>.*</article>", html[row.page_id], re.DOTALL)
        assert row.text == "\n".join(b.text for b in leaf_blocks(article[0]))


def test_pages_that_mark_no_article(spark, data_dir, field):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    plain = pages.withColumn("html", F.regexp_replace("html", "<(/?)(article|main)\\b", "<$1div"))
    assert markup_labels(plain) == []
    found = {r.page_id: r.text for r in main_texts(plain, ChainField.fit([])).collect()}
    assert found == {r.page_id: r.text for r in main_texts(pages, field).collect()} and all(found.values())
    assert main_texts(pages.limit(0), field).count() == 0


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p title=it's>One long sentence isn't here.</p>", ["One long sentence isn't here."]),
        ('<p>A</p><img alt="5" tall"><p>B</p>', ["A", "B"]),
        ("<p title='a > b' class=x>C</p>", ["C"]),
        ('<p><a href=/x?q="y>D</a> e', ["D e"]),
        ("<p hidden=>F</p><p\nid = \"<b>\">G", ["F", "G"]),
    ],
)
def test_quotes_in_tags(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(3)
    for _ in range(40):
        field = ChainField(rng.normal(size=len(FEATURES)), rng.normal(size=(2, 2)))
        features = rng.integers(0, 2, (rng.integers(1, 7), len(FEATURES))).astype(float)
        score = features @ field.weights
        value = lambda path: sum(score[i] for i, y in enumerate(path) if y) + sum(field.steps[a, b] for a, b in zip(path, path[1:]))
        best = max(itertools.product((0, 1), repeat=len(features)), key=value)
        assert tuple(map(int, field.decode(features))) == best
