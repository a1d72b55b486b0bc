"""Reports that join landed tables with each other: payments with their ledger, pull requests with reviews, references with records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.connectors import objects
from tidemark.functions import coerce as C
from tidemark.functions import json as J
from tidemark.operators import changes as K
from tidemark.sources import pages as S
from tidemark.tables import read_table

#: Columns of tickets that refer to records of other help-desk tables.
TICKET_REFERENCES = {"requester_id": "users", "assignee_id": "users", "organization_id": "organizations", "group_id": "groups", "brand_id": "brands"}


def latest_records(pages: DataFrame, by: list[str]) -> DataFrame:
    """The last record read under every id: ``by``, ``record_id`` and ``rec``, whatever page it came on."""
    body = F.try_parse_json("body")
    found = pages.where("status_code = 200").select(*by, "fetched_at", "page_id", F.posexplode(
        objects.records_of(body, F.col("source"), F.col("table_name"))).alias("position", "rec"))
    known = found.withColumn("record_id", C.text_value(J.field(F.col("rec"), "id"))).where("record_id != ''")
    return K.latest_per_key(known, ["table_name", "record_id"], ["fetched_at", "page_id", "position"])


def payment_ledger_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded charges and refunds against the balance transactions that book them, per record and currency.

    A record is ``matched``, ``not_booked``, booked with an amount that differs,
    or ``unexpected`` if only the ledger knows it.
    """
    charges = read_table(spark, root, "landed_pages").where("source = 'stripe' and table_name = 'charges'")
    others = read_table(spark, root, "object_pages").where("source = 'stripe' and table_name in ('refunds', 'balance_transactions')")
    records = latest_records(charges.unionByName(others, allowMissingColumns=True), ["source", "table_name"])

    def field(name: str) -> Column:
        return J.field(F.col("rec"), name)

    # A number or numeric text; a truth value is no amount.
    amount = F.coalesce(C.long_value(field("amount")), F.lit(0))
    known = records.select("table_name", "record_id", amount.alias("amount"), F.lower(C.text_value(field("currency"))).alias("currency"), *(
        C.text_value(field(c)).alias(c) for c in ("status", "type", "source")))
    signed = F.when(F.col("table_name") == "refunds", -F.col("amount")).otherwise(F.col("amount"))
    expected = known.where("table_name != 'balance_transactions' and status = 'succeeded'").select("record_id", "currency", signed.alias("expected"))
    booked = known.where("table_name = 'balance_transactions' and type in ('charge', 'refund') and source is not null").select(
        F.col("source").alias("record_id"), "currency", F.col("amount").alias("booked"))
    none = F.lit(None).cast("bigint")
    both = expected.withColumn("booked", none).unionByName(booked.withColumn("expected", none)).groupBy("record_id", "currency").agg(
        F.sum("expected").alias("expected_amount"), F.sum("booked").alias("booked_amount"))
    status = (F.when(F.col("booked_amount").isNull(), "not_booked").when(F.col("expected_amount").isNull(), "unexpected")
              .when(F.col("expected_amount") == F.col("booked_amount"), "matched").otherwise("amount_differs"))
    return both.withColumn("status", status)


def pull_request_review_times(spark: SparkSession, root: str) -> DataFrame:
    """How long every pull request waited for its first submitted review, and when it was first approved."""
    key, path = ["repository_owner", "repository_name", "pull_number"], r"/repos/([^/]+)/([^/]+)/pulls/(\d+)"

    def named(text: Column, end: str) -> list[Column]:
        owner, name, number = (F.regexp_extract(text, path + end, k) for k in (1, 2, 3))
        return [owner.alias(key[0]), name.alias(key[1]), number.try_cast("bigint").alias(key[2])]

    issues = S.issue_elements(read_table(spark, root, "landed_pages")).where(J.is_object(F.col("rec")))
    asked = issues.select(*named(C.text_value(J.field(F.col("rec"), "pull_request", "url")), "$"),
                          C.timestamp_value(J.field(F.col("rec"), "created_at")).alias("created_at"))
    asked = asked.where("pull_number is not null").groupBy(*key).agg(F.min("created_at").alias("created_at"))
    pages = read_table(spark, root, "object_pages").where("source = 'github' and table_name = 'reviews'")
    reviews = latest_records(pages, ["source", "table_name", "request"]).select(
        *named(F.col("request"), "/reviews"), C.iso_to_timestamp(C.text_value(J.field(F.col("rec"), "submitted_at"))).alias("at"),
        C.text_value(J.field(F.col("rec"), "state")).alias("state")).where("at is not null")
    given = reviews.groupBy(*key).agg(F.count("*").alias("reviews"), F.min("at").alias("first_review_at"),
                                      F.min(F.when(F.col("state") == "APPROVED", F.col("at"))).alias("first_approval_at"))
    wait = F.floor((F.unix_micros("first_review_at") - F.unix_micros("created_at")) / 1_000_000).cast("bigint")
    return asked.join(given, key, "left").select(*key, "created_at", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                                                 "first_review_at", "first_approval_at", wait.alias("wait_seconds"))


def missing_references(spark: SparkSession, root: str) -> DataFrame:
    """Ids that tickets and CRM records refer to but that never landed, with how many records refer to each."""
    tickets = read_table(spark, root, "ticket_feed")
    named = F.array(*(F.struct(F.lit(f"tickets.{c}").alias("relation"), F.lit(table).alias("kind"), F.col(c).cast("string").alias("missing_id"))
                      for c, table in TICKET_REFERENCES.items()))
    of_tickets = tickets.select(F.col("id").cast("string").alias("record"), F.inline(named))
    linked = J.as_entries(F.try_parse_json("associations"))
    changes = read_table(spark, root, "crm_changes").select("id", "object_type", F.explode(linked).alias("kind", "v"))
    plain, listed = F.col("v"), J.field(F.col("v"), "results")
    ids = F.coalesce(F.transform(J.as_elements(listed), lambda x: C.text_value(J.field(x, "id"))), F.transform(J.as_elements(plain), C.text_value))
    of_crm = changes.select(F.col("id").alias("record"), F.concat("object_type", F.lit("."), "kind").alias("relation"), F.concat(F.lit("crm."), "kind").alias("kind"),
                            F.explode(ids).alias("missing_id"))
    referred = of_tickets.unionByName(of_crm).where("missing_id != ''").groupBy("relation", "kind", "missing_id").agg(F.count_distinct("record").alias("records"))
    pages = read_table(spark, root, "object_pages").where((F.col("source") == "zendesk") & F.col("table_name").isin(list(TICKET_REFERENCES.values())))
    landed = latest_records(pages, ["source", "table_name"]).select(F.col("table_name").alias("kind"), F.col("record_id").alias("missing_id"))
    landed = landed.unionByName(read_table(spark, root, "crm_changes").select(F.concat(F.lit("crm."), "object_type").alias("kind"), F.col("id").alias("missing_id")))
    return referred.join(landed.distinct(), ["kind", "missing_id"], "left_anti").select("relation", "missing_id", "records")
