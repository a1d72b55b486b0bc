"""Main text of web pages: the given pages against a plain reading, and invented layouts."""

import html
import re

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.llm import webpages
from tidemark.tables import read_table

SCHEMA = "page_id long, url string, html string"


def extracted(spark, rows):
    found = webpages.extract_articles(spark.createDataFrame(rows, SCHEMA).withColumns({"site": F.lit(1), "main": F.lit("x"), "text": F.lit(0)}))
    return {r["page_id"]: r["text"] for r in found.collect()}


def test_given_pages(spark):
    root = data_dir("sf0.01")
    sources = {r["page_id"]: r["html"] for r in read_table(spark, root, "pages").collect()}
    found = webpages.page_articles(spark, root).collect()
    assert len(found) == len(sources)
    for row in found:
        inner = re.search(r"<article>(.*?)</article>", sources[row["page_id"]], re.S)[1]
        plain = re.sub(r"<[^>]*>", "", re.sub(r"</?(?:p|h1|br)\b[^>]*>", " ", inner))
        assert row["text"] == " ".join(html.unescape(plain).split())
        assert row["n_chars"] == len(row["text"])


def layout(k):
    """A page made up for the test, without speaking element names; only its position tells the article."""
    return (f'<html><body><div class="x1"><a href="/">Home</a> <a href="/a">About us</a></div>'
            f'<div class="x2"><h2>Part {k}</h2><p>The story of number {k} is long enough &amp; told in <i>full</i>,<br>line by line{k}.</p>'
            f'<p>Read it again and again, {k} times.</p><p>Share this story</p></div>'
            f'<div class="x3"><p>Offer {k * 7}</p></div><div class="x4"><p>All rights reserved</p></div></body></html>')


def test_template_of_a_site_without_speaking_names(spark):
    found = extracted(spark, [(k, f"https://Example.org/{k}", layout(k)) for k in range(12)])
    assert found == {k: f"Part {k} The story of number {k} is long enough & told in full, line by line{k}. Read it again and again, {k} times."
                     for k in range(12)}


def test_copies_keep_their_text(spark):
    page = "<body><div class=menu>Home</div><main><h1>Title</h1><p>One text everywhere.</p></main></body>"
    assert set(extracted(spark, [(k, f"//copies.example/{k}", page) for k in range(15)]).values()) == {"Title One text everywhere."}


def test_named_parts_are_left_out(spark):
    # Made up for the test: every kind of part that doesn't belong to an article.
    page = """<!doctype html><title>Name</title><style>p{}</style><header><h1>Site</h1></header><nav>Menu</nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>Big&nbsp;  news</h1></header><p>It &lt;works&gt;
    to<b>day</b><p>Second<script>var x = "</p>";</script><form><label>Mail</label><input></form><aside>See also</aside>
    <!-- <p>hidden</p> --><section id="comments"><p>First!</p></section></article><div class="sidebar-left">Links</div><footer>End</footer>"""
    assert extracted(spark, [(1, "http://a.example", page)]) == {1: "Big news It <works> today Second"}


def test_odd_rows(spark):
    rows = [(1, None, None), (2, None, ""), (3, "not a url", "plain text, no markup"), (3, "not a url", "plain text, no markup"),
            (None, "http://b.example/1", "<p>unclosed <b>tags <p>here <a title='>'>x</a> 1 < 2"), (5, "http://b.example/2", "<p>" + "word " * 300_000)]
    found = extracted(spark, rows)
    assert found == {1: "", 2: "", 3: "plain text, no markup", None: "unclosed tags here x 1 < 2", 5: " ".join(["word"] * 300_000)}
    assert extracted(spark, []) == {}
