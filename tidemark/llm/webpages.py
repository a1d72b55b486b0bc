"""Main text of web pages, found by the template that pages of one host share.

A page is read as tokens: its elements, each told by the path that leads to
it, and the texts of its blocks.  How often a token occurs in every page of a
host is its occurrence vector.  Tokens with equal vectors form a class; paths
nest the classes into the host's template.  Text that belongs to a class with
elements is part of the template, and what varies between them fills its
slots.  The slots inside the element that holds most of a host's text, less
those named as menus, adverts and the like, are the article.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import text_slices
from tidemark.llm.store import stored
from tidemark.tables import read_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|noscript|template|svg|iframe|select|textarea|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements that don't end a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their kind begins.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that hold text itself and so can't be the one around an article.
TEXTUAL = set("p li dt dd h1 h2 h3 h4 h5 h6 pre blockquote figcaption caption ul ol dl table tbody thead tr a".split())
CONTENT = {"html", "body", "main", "article"}

#: Elements, roles, and words in classes and ids that mark what isn't part of an article.
ASIDE_TAGS = set("nav footer aside form button menu dialog head".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
ASIDE_WORDS = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo related "
                  "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split())

ROOT = 0
MOST = 0.7
FEWEST_PAGES = 10


class Element(NamedTuple):
    """An open element: its name, the token of its path, whether it is outside any article, and the levels above it."""

    tag: str
    token: int
    aside: bool
    path: tuple[int, ...]


class Block(NamedTuple):
    text: str
    inside: Element
    linked: int


@functools.lru_cache(100_000)
def element_kind(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The name an element has in a path, and whether it is no part of an article, or only if it isn't inside one."""
    found = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
    named = f"{found.get('class', '')} {found.get('id', '')}"
    words = set(re.findall(r"[a-z]+", named))
    aside = tag in ASIDE_TAGS or "hidden" in found or found.get("role") in ASIDE_ROLES or bool(words & ASIDE_WORDS)
    general = re.sub(r"(?<=[-_])[0-9]+|[0-9]{3,}", "0", named)  # such as post-1234, which no other page has
    return f"{tag} {general}", aside and tag not in CONTENT, tag == "header" or "header" in words


@functools.lru_cache(100_000)
def path_token(above: int, name: str) -> int:
    return xxhash.xxh64_intdigest(name, above) >> 1 or 1


def read_page(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page that aren't inline, and its blocks of text, in order.

    White space inside a block is one space, character references are decoded,
    and scripts, styles and comments are left out.
    """
    stack = [Element("", ROOT, False, (ROOT,))]
    elements, blocks, parts = [stack[0]], [], []
    links = linked = last = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, stack[-1], linked))
            parts.clear()
        linked = 0

    for found in MARKUP.finditer(page):
        if found.start() > last:
            parts.append(page[last:found.start()])
            linked += links and found.start() - last
        last = found.end()
        tag = found["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = int(not found["end"])
            continue
        if tag == "br":
            parts.append(" ")
            continue
        end_block()
        if found["end"]:
            level = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if level and (tag != "p" or level == len(stack) - 1):
                del stack[level:]
        elif tag not in VOID:
            if stack[-1].tag == "p" or stack[-1].tag in SELF_CLOSING.get(tag, ()):
                stack.pop()
            name, aside, heading = element_kind(tag, found["attributes"])
            above = stack[-1]
            aside = above.aside or aside or heading and not any(e.tag in ("article", "main") for e in stack)
            token = path_token(above.token, name)
            stack.append(Element(tag, token, aside, (*above.path, token)))
            elements.append(stack[-1])
    parts.append(page[last:])
    end_block()
    return elements, blocks


def text_token(block: Block) -> int:
    """The token of a text: what it says and where it stands."""
    return xxhash.xxh64_intdigest(block.text, block.inside.token) >> 1 or 1


def page_tokens(page: str) -> dict[int, list[int]]:
    """Of each token: 1 if it can hold an article, 0 for other elements and -1 for texts; its level; count; characters of unlinked text."""
    elements, blocks = read_page(page)
    tokens: dict[int, list[int]] = {}
    for e in elements:
        tokens.setdefault(e.token, [int(e.tag not in TEXTUAL and not e.aside), len(e.path), 0, 0])[2] += 1
    for b in blocks:
        tokens.setdefault(text_token(b), [-1, len(b.inside.path), 0, len(b.text)])[2] += 1
        if not b.inside.aside:
            for token in b.inside.path:
                tokens[token][3] += max(0, len(b.text) - b.linked)
    return tokens


def occurrences(pages: DataFrame) -> DataFrame:
    """Every token of every site with its occurrence vector, as two sums that are equal for equal vectors.

    ``pages`` has ``site`` and ``html``.  Tasks add up what they have seen before they send it.
    """
    names = ["site", "token", "kind", "level", "pages", "times", "chars", "vector_a", "vector_b"]
    schema = T.StructType([T.StructField("site", T.StringType()), *(T.StructField(c, T.LongType()) for c in names[1:])])

    def rows(sums: dict) -> pa.RecordBatch:
        columns = zip(*((*key, *values) for key, values in sums.items()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 0 else pa.int64()) for k, c in enumerate(columns)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list[int]] = {}
        for batch in batches:
            for site, page in zip(batch["site"].to_pylist(), batch["html"].to_pylist(), strict=True):
                seed = xxhash.xxh64_intdigest(page or "")
                for token, (kind, level, times, chars) in page_tokens(page or "").items():
                    drawn = xxhash.xxh64_intdigest(times.to_bytes(8, "little"), seed)
                    own = sums.setdefault((site, token), [kind, level, 0, 0, 0, 0, 0])
                    for k, more in enumerate((1, times, chars, drawn >> 33, drawn & 0x7FFFFFFF), 2):
                        own[k] += more
                if len(sums) > 50_000:
                    yield rows(sums)
                    sums = {}
        if sums:
            yield rows(sums)

    seen = pages.select("site", "html").mapInArrow(run, schema)
    return seen.groupBy("site", "token").agg(F.max("kind").alias("kind"), F.max("level").alias("level"),
                                             *(F.sum(c).alias(c) for c in names[4:]))


def site_templates(tokens: DataFrame) -> DataFrame:
    """Per site the token of the element that holds its articles (``main``) and the texts that belong to its template (``fixed``).

    ``main`` is the innermost element that is on a page once and holds at
    least 70 % of the text.  ``fixed`` are the texts found exactly where some
    element is, on ten pages or more.  Pages that are all copies of each other
    would have nothing else, so texts that make up over half of a page stay.
    """
    known = stored(tokens.where((F.col("kind") >= 0) | (F.col("pages") >= FEWEST_PAGES)), "site-tokens")
    whole = known.where(F.col("token") == ROOT).select("site", F.col("chars").alias("all_chars"), F.col("pages").alias("all_pages"))
    around = known.where("kind = 1 and times = pages").join(whole, "site").where(F.col("chars") >= MOST * F.col("all_chars"))
    main = around.groupBy("site").agg(F.max_by("token", F.struct("level", "token")).alias("main"))
    classes = known.where((F.col("pages") >= FEWEST_PAGES) & (F.col("times") == F.col("pages"))).groupBy("site", "vector_a", "vector_b").agg(
        F.max("kind").alias("kind"), F.collect_list(F.when(F.col("kind") < 0, F.col("token"))).alias("texts"),
        F.sum(F.when(F.col("kind") < 0, F.col("chars")).otherwise(0)).alias("text_chars"))
    fixed = classes.where("kind >= 0").groupBy("site").agg(
        F.flatten(F.collect_list("texts")).alias("fixed"), F.sum("text_chars").alias("fixed_chars"))
    joined = whole.join(main, "site", "left").join(fixed, "site", "left")
    return joined.select("site", F.coalesce("main", F.lit(ROOT)).alias("main"), F.when(
        F.col("fixed_chars") <= F.col("all_chars") / 2, F.col("fixed")).alias("fixed"))


def article(page: str, main: int, fixed: set[int]) -> str:
    """The text in a page's slots: its blocks inside the main element, and its title, less what belongs to the template."""
    blocks = [b for b in read_page(page)[1] if not b.inside.aside]
    if not any(main in b.inside.path for b in blocks):
        main = ROOT  # a page of another layout
    return " ".join(b.text for b in blocks if (main in b.inside.path or b.inside.tag == "h1") and not (fixed and text_token(b) in fixed))


def host(url: Column) -> Column:
    """The host that an address names, in lower case; empty if it names none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, to rows with ``url`` and ``html``.

    Null and empty pages have empty text.  Pages without a host share one
    template.  Repeated rows are kept, other columns pass through, and a column
    already called ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c != "text"]
    templates = stored(site_templates(occurrences(pages.select(host(F.col("url")).alias("site"), "html"))), "site-templates")
    rows = pages.select(host(F.col("url")).alias("site"), F.struct("html", F.struct(*kept).alias("given")).alias("page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given, texts = batch["page"].field("given"), []
            for page, main, fixed in zip(batch["page"].field("html").to_pylist(), batch["main"].to_pylist(), batch["fixed"].to_pylist(), strict=True):
                texts.append(article(page or "", main or ROOT, set(fixed or ())))
            yield pa.RecordBatch.from_arrays([*(given.field(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return rows.join(templates, "site", "left").drop("site").mapInArrow(
        run, T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())]))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every landed page and its length."""
    found = extract_articles(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
