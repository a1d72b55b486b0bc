"""Landing of every table whose raw pages lie together in ``object_pages``, driven by the table catalog.

Keys, cursor paths and destinations are data of the catalog's rows, so one scan
of the pages lands all tables of a mode: change tables by their cursor,
append tables by first sight, snapshot tables by their latest complete listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import coerce as C
from tidemark.functions import json as J
from tidemark.functions import records as R
from tidemark.operators import changes as K
from tidemark.operators.chains import follow_chains
from tidemark.plans.publish import write_table
from tidemark.session import fresh_folder
from tidemark.sources import pages as S
from tidemark.tables import path_exists, read_table

PAGE_PARAMETER = r"([?&])page=(\d+)(&|$)"
TEAM_DETAIL = r"^/orgs/[^/?]+/teams/[^/?]+"


def _at(v: Column, key: Column) -> Column:
    """A field of an object whose name is itself a column."""
    return F.try_element_at(J.as_entries(v), key)


def _follow(v: Column, dotted: Column) -> Column:
    """The value at a dotted path that is a column."""
    return F.aggregate(F.split(dotted, r"\."), v, _at)


def records_of(body: Column, source: Column, table_name: Column) -> Column:
    """The list of records in a page's body, which lies elsewhere for every source."""
    return J.as_elements(
        F.when(source == "github", body).when(source == "stripe", J.field(body, "data"))
        .when(source.isin("hubspot", "mixpanel"), J.field(body, "results")).when(source == "zendesk", _at(body, table_name)))


def write_parts(rows: DataFrame, path: str, parts: list[str]) -> DataFrame:
    """Writes the rows into a folder per value of ``parts`` and returns the landed rows."""
    kept = rows.select("*", *(F.col(p).alias(f"to_{p}") for p in parts))
    kept.write.mode("append").partitionBy(*(f"to_{p}" for p in parts)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).option("basePath", path).parquet(path).select(rows.columns)


def change_tables(catalog: DataFrame) -> DataFrame:
    """The tables that land by key and cursor."""
    return catalog.where("coalesce(ingestion_type, 'cdc') in ('cdc', 'cdc_with_deletes')")


def changed_objects(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """The current record of every key of all catalogued tables: the greatest sequence, then the latest fetch, page and position."""
    tables = catalog.select("source", "table_name", F.col("primary_keys")[0].alias("key"), "cursor_field",
                            F.coalesce("destination", "table_name").alias("destination"))
    found = pages.where("status_code = 200").join(tables, ["source", "table_name"])
    body = F.try_parse_json("body")
    records = found.select("source", "table_name", "destination", "key", "cursor_field", "request", "fetched_at", "page_id", F.posexplode(
        records_of(body, F.col("source"), F.col("table_name"))).alias("position", "rec"))
    keyed = records.withColumn("record_id", C.text_value(_at(F.col("rec"), F.col("key")))).where("record_id != ''")
    typed = keyed.select("source", "table_name", "record_id", "destination",
                         C.timestamp_value(_follow(F.col("rec"), F.col("cursor_field"))).alias("sequence"),
                         "page_id", C.text_value(F.col("rec")).alias("record"), "request", "fetched_at", "position")
    state = K.latest_per_key(typed, ["source", "table_name", "record_id"], ["sequence", "fetched_at", "page_id", "position"])
    return state.drop("fetched_at", "position")


def land_object_tables(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Current records of every change table, each in a folder of its own, with the next cursors and the unreadable pages beside them."""
    path, pages = destination or fresh_folder(spark, "tables/objects"), read_table(spark, root, "object_pages")
    tables = change_tables(read_table(spark, root, "connector_tables"))
    landed = write_parts(changed_objects(tables, pages).drop("request"), f"{path}/tables", ["source", "destination"])
    landed.groupBy("source", "table_name").agg(F.max("sequence").alias("next_cursor")).write.parquet(f"{path}/cursors")
    unreadable_pages(pages).write.parquet(f"{path}/quarantine")
    return landed


def typed_objects(spark: SparkSession, root: str, source: str, tables: list[str], fields: str) -> DataFrame:
    """The current records of some tables of one source, typed by a declared schema, with ``request`` and all of it as ``record``."""
    def chosen(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("source") == source) & F.col("table_name").isin(tables))

    state = changed_objects(chosen(read_table(spark, root, "connector_tables")), chosen(read_table(spark, root, "object_pages")))
    value, _ = R.typed_record(F.try_parse_json("record"), T.StructType.fromDDL(fields))
    return state.select("table_name", "request", "record", value.alias("x")).select("table_name", "request", "record", "x.*")


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Successful pages whose body isn't JSON, as when it was cut off."""
    return pages.where((F.col("status_code") == 200) & F.try_parse_json("body").isNull()).select("page_id", "source", "table_name", "request", "body")


# ------------------------------------------------------------- append tables

def first_records(pages: DataFrame) -> DataFrame:
    """Every commit and pull-request review as it was first read: its ``request``, ``page_id`` and parsed ``rec``."""
    key, request = F.when(F.col("table_name") == "commits", F.lit("sha")).otherwise(F.lit("id")), F.col("request")
    found = pages.where("status_code = 200 and source = 'github' and table_name in ('commits', 'reviews')").select(
        "table_name", "request", "fetched_at", "page_id", F.posexplode(J.as_elements(F.try_parse_json("body"))).alias("position", "rec"))
    keyed = found.withColumn("record_id", C.text_value(_at(F.col("rec"), key))).where("record_id != ''")
    return keyed.groupBy("table_name", "record_id").agg(
        F.min_by(F.struct("request", "page_id", "rec"), F.struct("fetched_at", "page_id", "position")).alias("x")).select("table_name", "record_id", "x.*")


def appended_objects(pages: DataFrame) -> DataFrame:
    """Commits and reviews with the columns that both have."""
    first, request = first_records(pages), F.col("request")
    commit, rec = F.col("table_name") == "commits", F.col("rec")

    def either(of_commit: tuple[str, ...], of_review: tuple[str, ...]) -> Column:
        return F.when(commit, C.text_value(J.field(rec, *of_commit))).otherwise(C.text_value(J.field(rec, *of_review)))

    def part(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract(request, pattern, group), F.lit(""))

    return first.select(
        "table_name", "record_id", part(r"^/repos/([^/]+)/([^/?]+)", 1).alias("repository_owner"),
        part(r"^/repos/([^/]+)/([^/?]+)", 2).alias("repository_name"), part(r"/pulls/(\d+)/reviews", 1).try_cast("bigint").alias("pull_number"),
        either(("author", "login"), ("user", "login")).alias("author_login"), either(("commit", "message"), ("body",)).alias("message"),
        C.iso_to_timestamp(either(("commit", "author", "date"), ("submitted_at",))).alias("written_at"),
        F.when(~commit, C.text_value(J.field(rec, "state"))).alias("state"), "page_id")


def land_append_tables(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Commits and reviews appended to a table each; those that an earlier run landed in ``destination`` stay as they are."""
    path = f"{destination or fresh_folder(spark, 'tables/appended')}/tables"
    found = appended_objects(read_table(spark, root, "object_pages"))
    if path_exists(spark, path):
        landed = spark.read.schema(found.schema).parquet(path).select("table_name", "record_id")
        found = found.join(landed, ["table_name", "record_id"], "left_anti")
    return write_parts(found, path, ["table_name"])


# --------------------------------------------------------------- paged reads

def paged_read_chains(spark: SparkSession, root: str) -> DataFrame:
    """The reads that landed pages belong to: first request, number of pages, and the request at which a read broke off.

    Every page names its next request in the style of its source.
    ``missing_request`` is NULL if the last page of a read names none.
    """
    name = ["source", "table_name", "request"]
    pages = latest_answers(read_table(spark, root, "object_pages")).select(*name, F.col("page_id").alias("id"), S.next_request(F.col("json")).alias("named"))
    pages = write_table(spark, pages, "page_links")
    answers = pages.select("source", "table_name", F.col("request").alias("named"), F.col("id").alias("next"))
    links = write_table(spark, pages.join(answers, ["source", "table_name", "named"], "left").select(*name, "id", "named", "next"), "page_links")
    chains = follow_chains(links.select("id", "next"))
    first = links.join(links.select(F.col("next").alias("id")), "id", "left_anti").select(*name, "id")
    ends = links.select(F.col("id").alias("last"), F.col("named").alias("missing_request"))
    return first.join(chains, "id").join(ends, "last").select(
        "source", "table_name", F.col("request").alias("first_request"), F.col("length").alias("pages"), "missing_request")


# ----------------------------------------------------------- snapshot tables

def latest_answers(pages: DataFrame) -> DataFrame:
    """The latest readable answer to every request, with its parsed ``json``."""
    readable = pages.where("status_code = 200").where(F.try_parse_json("body").isNotNull())
    latest = K.latest_per_key(readable, ["source", "table_name", "request"], ["fetched_at", "page_id"])
    return latest.withColumn("json", F.try_parse_json("body"))


def listings(answers: DataFrame) -> DataFrame:
    """Pages of listings with their ``listing``, its ``page`` number, and ``last``, the number of its last page if all up to it are there."""
    page = F.regexp_extract("request", PAGE_PARAMETER, 2).try_cast("bigint")
    size, total = (J.field(F.col("json"), name, type_="bigint") for name in ("page_size", "total"))
    ends = F.when(F.col("source") == "mixpanel", (page + 1) * size >= total).otherwise(S.next_link(F.col("link_header")).isNull())
    marked = answers.select("*", F.regexp_replace("request", PAGE_PARAMETER, "$1").alias("listing"), page.alias("page"),
                            (page.isNull() | F.coalesce(ends, F.lit(False))).alias("ends"))
    key = ["source", "table_name", "listing"]
    lasts = marked.groupBy(*key).agg(F.min(F.when(F.col("ends"), F.coalesce("page", F.lit(0)))).alias("last"))
    counted = marked.select(*key, "page").join(lasts, key).where(F.coalesce("page", F.lit(0)) <= F.col("last")).groupBy(*key, "last").agg(
        F.count_distinct(F.coalesce("page", F.lit(0))).alias("there"), F.max("page").isNull().alias("single"))
    first = F.when(F.col("source") == "mixpanel", 0).otherwise(1)
    whole = counted.where(F.col("single") | (F.col("there") == F.col("last") - first + 1)).select(*key, "last")
    return marked.join(whole, key, "left")


def snapshot_objects(pages: DataFrame) -> DataFrame:
    """Records of listings, of which incomplete ones give none, with the fields of detail pages over those listed."""
    request, table = F.col("request"), F.col("table_name")
    parent = F.coalesce(*(F.nullif(F.regexp_extract(request, p, 1), F.lit("")) for p in (
        r"^/repos/([^/]+/[^/?]+)", r"^/orgs/([^/?]+)", r"[?&]cohort=([^&]*)")), F.lit(""))
    body = F.col("json")
    elements = (F.when(J.is_object(body) & ((table == "users") | request.rlike(TEAM_DETAIL)), F.array(body))
                .otherwise(F.coalesce(J.as_elements(body), J.as_elements(J.field(body, "cohorts")), J.as_elements(J.field(body, "results")))))
    # The text of each record keeps the order of keys inside its values, which parsed values don't.
    kept = J.keep_numbers(F.col("body"))
    texts = F.coalesce(F.when(J.as_elements(body).isNotNull(), F.from_json(kept, "array<string>")),
                       F.from_json(kept, "cohorts array<string>")["cohorts"], F.from_json(kept, "results array<string>")["results"], F.array(kept))
    found = pages.select("source", "table_name", "request", parent.alias("parent"), "page", F.posexplode(
        F.arrays_zip(elements.alias("rec"), texts.alias("text"))).alias("position", "x"))
    rec = F.col("x.rec")
    ids = F.coalesce(*(F.nullif(C.text_value(J.field(rec, name)), F.lit("")) for name in ("id", "$distinct_id")))
    fields = F.transform_values(F.from_json("x.text", "map<string,string>"), lambda k, text: C.json_text(F.try_element_at(J.as_entries(rec), k), text))
    return found.select("source", "table_name", "parent", ids.alias("record_id"), fields.alias("fields"), request.rlike(TEAM_DETAIL).alias("detail"),
                        "page", "position").where("record_id is not null")


def snapshot_state(spark: SparkSession, root: str, only: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of the latest complete listings of the snapshot tables, or ``only`` of some, and the listings that are incomplete."""
    tables = read_table(spark, root, "connector_tables").where("ingestion_type = 'snapshot'").select("source", "table_name")
    pages = read_table(spark, root, "object_pages").join(tables, ["source", "table_name"], "left_semi")
    answers = latest_answers(pages if only is None else pages.where(only))
    details = answers.where(F.col("request").rlike(TEAM_DETAIL)).withColumn("page", F.lit(0).cast("bigint"))
    listed = listings(answers.where(~F.col("request").rlike(TEAM_DETAIL)))
    key = ["source", "table_name", "parent", "record_id"]
    complete = listed.where(F.coalesce("page", F.lit(0)) <= F.col("last"))
    records = snapshot_objects(complete.select(answers.columns + ["page"]).unionByName(details))
    state = records.groupBy(*key).agg(*(
        F.max_by(F.when(F.col("detail") == of_detail, F.col("fields")), F.when(F.col("detail") == of_detail, F.struct("page", "position"))).alias(name)
        for name, of_detail in (("fields", False), ("more", True))))
    more = F.coalesce("more", F.create_map().cast("map<string,string>"))
    merged = F.map_concat(F.map_filter("fields", lambda k, _: ~F.map_contains_key(more, k)), more)
    return (state.where("fields is not null").select(*key, merged.alias("fields")),
            listed.where("last is null").select("source", "table_name", "listing").distinct())


def land_snapshot_tables(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """The latest complete listing of every snapshot table, each in a folder of its own, with a report of incomplete listings."""
    state, incomplete = snapshot_state(spark, root)
    path = destination or fresh_folder(spark, "tables/snapshots")
    incomplete.write.parquet(f"{path}/incomplete")
    return write_parts(state, f"{path}/tables", ["source", "table_name"])


def listed_fields(spark: SparkSession, root: str, source: str, tables: list[str], fields: str) -> DataFrame:
    """Snapshot tables of one source with some fields typed, beside ``table_name``, ``parent`` and ``record_id``."""
    state, _ = snapshot_state(spark, root, (F.col("source") == source) & F.col("table_name").isin(tables))
    columns = []
    for f in T.StructType.fromDDL(fields):
        text, name = F.try_element_at("fields", F.lit(f.name)), f.name.lstrip("$")
        plain = {"bigint": C.text_to_long, "boolean": C.text_to_boolean, "timestamp": C.text_to_timestamp, "string": lambda x: x}
        columns.append(plain.get(f.dataType.simpleString(), lambda x, kind=f.dataType: F.from_json(x, kind))(text).alias(name))
    return state.select("table_name", "parent", "record_id", *columns)
