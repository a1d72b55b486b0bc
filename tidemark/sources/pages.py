"""Records inside raw API pages as they were fetched.

A landed page holds the HTTP status, the paging header and the body text.
Issue pages carry a JSON array of issues; charge pages a list object with
``data`` and ``has_more``.  Each body is parsed once with ``from_json`` into
VARIANT elements, one row per element with its position in the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import coerce as C
from tidemark.functions import json as J

# Paging header part that points at the next page: <url>; rel="next".
NEXT_LINK = r'<([^>]*)>\s*;\s*rel="next"'
# Path of a repository's requests: /repos/OWNER/REPO/issues, /repos/OWNER/REPO/pulls.
REPOSITORY_PATH = r"^/repos/([^/]+)/([^/?]+)/(?:issues|pulls)"


def ok_pages(pages: DataFrame, source: str, table_name: str) -> DataFrame:
    """Successful pages of one source table; error pages (403, 429, ...) are skipped."""
    return pages.where((F.col("source") == source) & (F.col("table_name") == table_name)
                       & (F.col("status_code") == 200))


def _explode(pages: DataFrame, elements: Column, extra: list[Column]) -> DataFrame:
    return pages.select(
        "page_id", "fetched_at", "request", *extra,
        F.posexplode(elements).alias("position", "rec"),
    ).withColumn("position", F.col("position").cast("bigint"))


def _each(body: Column, raw: Column) -> Column:
    """The elements of a list parsed one by one, from their texts ``raw``; null for those that can't be parsed.

    A body that was cut off has no root value and gives no elements.
    """
    return F.when(F.get_json_object(body, "$").isNotNull(), F.transform(raw, lambda x: F.try_parse_json(J.restore_numbers(F.coalesce(x, F.lit("null"))))))


def issue_elements(pages: DataFrame) -> DataFrame:
    """Every element of the body array of successful issue pages (objects or not)."""
    ok = ok_pages(pages, "github", "issues")
    # One faulty record keeps the list from being parsed as a whole.
    body = F.col("body")
    return _explode(ok, F.coalesce(F.from_json(body, "array<variant>"), _each(body, F.from_json(body, "array<string>"))), [])


def issue_elements_apart(pages: DataFrame) -> DataFrame:
    """Every element of successful issue pages, each parsed by itself, so that a bad one costs no other.

    ``text`` is the element's JSON text and ``rec`` its parsed value, null if
    it can't be parsed.  A page that isn't a readable list is one row without
    ``position``, whose ``text`` is the body.
    """
    body = F.col("body")
    whole = J.as_elements(F.try_parse_json(body))
    # A body that was cut off has no root value, one with a faulty record still has.
    texts = F.when(F.get_json_object(body, "$").isNotNull(), F.from_json(body, "array<string>"))
    apart = F.when(whole.isNotNull(), F.transform(whole, lambda x: F.struct(x.alias("rec"), F.try_variant_get(x, "$", "string").alias("text")))).otherwise(
        F.arrays_zip(_each(body, texts).alias("rec"), texts.alias("text")))
    found = ok_pages(pages, "github", "issues").select("page_id", "request", "body", apart.alias("elements"))
    rows = found.select("page_id", "request", "body", "elements", F.posexplode_outer("elements").alias("position", "x"))
    # An empty list has no elements and nothing wrong with it.
    return rows.where(F.col("position").isNotNull() | F.col("elements").isNull()).select(
        "page_id", "request", F.col("position").cast("bigint").alias("position"), "x.rec", F.coalesce("x.text", F.when(F.col("position").isNull(), body)).alias("text"))


def charge_elements(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Every element of body.data of successful charge pages.

    With ``with_text`` each element also carries ``raw``, its JSON text with
    keys in the given order and numbers kept for ``coerce.json_text`` (a second parse of the body).
    """
    ok = ok_pages(pages, "stripe", "charges")
    raw = F.from_json(J.keep_numbers(F.col("body")), "data array<string>")["data"]
    data = F.coalesce(F.from_json("body", "data array<variant>")["data"], _each(F.col("body"), raw))
    if not with_text:
        return _explode(ok, data, [])
    zipped = ok.select("page_id", "fetched_at", "request",
                       F.arrays_zip(data.alias("rec"), raw.alias("raw")).alias("_z"))
    return (zipped.select("page_id", "fetched_at", "request", F.posexplode("_z").alias("position", "_e"))
            .select("page_id", "fetched_at", "request", F.col("position").cast("bigint").alias("position"),
                    F.col("_e.rec").alias("rec"), F.col("_e.raw").alias("raw")))


def object_elements(pages: DataFrame, source: str, table_name: str, key: str | None = None) -> DataFrame:
    """Every element of the body array, or of the array under ``key``, with ``raw``, its JSON text for ``coerce.json_text``.

    Bodies that were cut off hold no elements.
    """
    body = F.try_parse_json("body")
    kept = J.keep_numbers(F.col("body"))
    raw = F.from_json(kept, f"`{key}` array<string>")[key] if key else F.from_json(kept, "array<string>")
    rec = F.coalesce(J.as_elements(J.field(body, key) if key else body), _each(F.col("body"), raw))
    found = _explode(ok_pages(pages, source, table_name), F.arrays_zip(rec.alias("rec"), raw.alias("raw")), [])
    return found.select("page_id", "fetched_at", "request", "position", "rec.rec", "rec.raw")


def has_id(rec: Column) -> Column:
    """An object with a non-empty id."""
    id_text = C.text_value(J.field(rec, "id"))
    return J.is_object(rec) & id_text.isNotNull() & (id_text != "")


def issue_records(pages: DataFrame) -> DataFrame:
    """Issue records: objects with a non-empty id, repeats across pages kept."""
    return issue_elements(pages).where(has_id(F.col("rec")))


def charge_records(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Charge records: objects with a non-empty id, repeats across pages kept."""
    return charge_elements(pages, with_text).where(has_id(F.col("rec")))


def repository_of(request: Column) -> tuple[Column, Column]:
    """Owner and repository name from the path of an issues or pull-request listing."""
    return F.regexp_extract(request, REPOSITORY_PATH, 1), F.regexp_extract(request, REPOSITORY_PATH, 2)


def next_link(link_header: Column) -> Column:
    """The URL of the rel="next" part of a Link header, NULL if none."""
    url = F.regexp_extract(link_header, NEXT_LINK, 1)
    return F.when(link_header.rlike(NEXT_LINK), url)


def page_continuations(pages: DataFrame) -> DataFrame:
    """Where paging continues after each successful page, or that it was the last.

    Code-hosting pages continue at the Link header's next URL; payment pages
    after the id of their last record while ``has_more`` is true.
    """
    ok = pages.where(F.col("status_code") == 200)
    body = F.from_json("body", "data array<variant>, has_more variant")
    last = F.try_element_at(body["data"], F.lit(-1))
    more = F.coalesce(F.try_variant_get(body["has_more"], "$", "boolean"), F.lit(False)) & \
        (J.kind(body["has_more"]) == "boolean")
    stripe_next = F.when(more, C.text_value(J.field(last, "id")))
    nxt = (F.when(F.col("source") == "github", next_link(F.col("link_header")))
           .when(F.col("source") == "stripe", stripe_next))
    return ok.select("page_id", "source", nxt.alias("next")).withColumn("is_last", F.col("next").isNull())


def with_parameter(request: Column, name: str, value: Column) -> Column:
    """A request with one parameter set, appended if it isn't there."""
    before = F.regexp_extract(request, rf"^(.*[?&]{name}=)[^&]*(.*)$", 1)
    after = F.regexp_extract(request, rf"^(.*[?&]{name}=)[^&]*(.*)$", 2)
    appended = F.concat(request, F.when(F.contains(request, F.lit("?")), F.lit("&")).otherwise(F.lit("?")), F.lit(f"{name}="), value)
    return F.when(before != "", F.concat(before, value, after)).otherwise(appended)


def next_request(body: Column) -> Column:
    """The request that a page names as its next, in the paging style of its source; NULL if it names none.

    Reads ``source``, ``request`` and ``link_header`` beside the parsed body.
    """
    source, request = F.col("source"), F.col("request")
    last = F.try_element_at(F.filter(J.as_elements(J.field(body, "data")), J.is_object), F.lit(-1))
    more, ended = (F.coalesce(J.field(body, name, type_="boolean"), F.lit(False)) for name in ("has_more", "end_of_stream"))
    page, size, total = (J.field(body, name, type_="bigint") for name in ("page", "page_size", "total"))
    after = C.text_value(J.field(body, "paging", "next", "after"))
    return (F.when(source == "github", F.regexp_replace(next_link(F.col("link_header")), r"^[a-z]+://[^/]+(/api(?=/))?", ""))
            .when((source == "zendesk") & ~ended, F.regexp_replace(C.text_value(J.field(body, "next_page")), r"^[a-z]+://[^/]+", ""))
            .when((source == "stripe") & more, with_parameter(request, "starting_after", C.text_value(J.field(last, "id"))))
            .when(source == "hubspot", with_parameter(request, "after", after))
            .when((source == "mixpanel") & ((page + 1) * size < total), with_parameter(request, "page", (page + 1).cast("string"))))
