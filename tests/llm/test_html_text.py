import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import html_text
from llm.sample_pages import PageMaker


@pytest.fixture(scope="module")
def extractor():
    return html_text.learn()


def test_unseen_pages_lose_hardly_a_block(extractor):
    maker, wrong, blocks = PageMaker(77), 0, 0
    for _ in range(300):
        page = html_text.Page(maker.page())
        kept = html_text.decode(page.parent, extractor.trees.margin(html_text.features(page, extractor.names)))
        wrong += sum(kept[n] != page.main[n] for n, _ in page.runs)
        blocks += len(page.runs)
    assert wrong / blocks < 0.01


def test_an_article_is_taken_out_of_its_page(spark, extractor):
    page = """<html><head><title>T &amp; T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies on this site</p></div><article><h1>A   title</h1><script>var x = "</p>";</script>
    <p>Fish &amp; chips,\n <b>hot</b><br>and&nbsp;salty.<p>Second part.</p><div class="comments"><h3>Comments</h3><div class="comment"><p>Nice one</p></div></div></article>
    <aside class="sidebar"><h3>More</h3><ul><li><a href="/m">Other news</a></li></ul></aside><footer>&copy; Somebody</footer></body></ht"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, "</p></div>")], "page_id int, html string")
    found = {r.page_id: r.t for r in rows.select("page_id", html_text.main_text(F.col("html"), extractor).alias("t")).collect()}
    assert found[1] == "A title\nFish & chips, hot and salty.\nSecond part."
    assert found[2] == found[3] == ""
    assert found[4] in ("", "<") and found[5] == ""


def test_no_element_outlives_its_parent():
    rng = np.random.default_rng(0)
    for _ in range(200):
        parent = [-1] + [int(rng.integers(i)) for i in range(1, 8)]
        margin = rng.normal(size=8)
        kept = html_text.decode(parent, margin)
        assert all(kept[parent[i]] for i in range(1, 8) if kept[i])
        valid = ([True, *(bool(m >> i & 1) for i in range(7))] for m in range(128))
        best = max(margin[np.array(v)].sum() for v in valid if all(v[parent[i]] or not v[i] for i in range(1, 8)))
        assert margin[np.array(kept)].sum() == pytest.approx(best)
