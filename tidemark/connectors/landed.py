"""Jobs over all landed sources at once: record times, conformance, paging, cursors and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.connectors import cloudwatch, github, hubspot, mixpanel, zendesk
from tidemark.functions import coerce as C
from tidemark.functions import json as J
from tidemark.functions.times import utc_date
from tidemark.operators import offsets as O
from tidemark.operators import quality as Q
from tidemark.session import fresh_folder
from tidemark.sources import pages as S
from tidemark.sqlcheck import jtext, jts, page_elements, page_records, zoned_ts
from tidemark.tables import read_table

# Required fields of each landed record type.
REQUIRED_FIELDS = {("github", "issues"): ["id", "number"], ("stripe", "charges"): ["id"]}
# Seconds a change may take to land before it counts as late.
LATE_AFTER_SECONDS = 86_400


def coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Record times as UTC instants: issue ``updated_at`` and charge ``created``."""
    pages = read_table(spark, root, "landed_pages")

    def times(records: DataFrame, source: str, field: str) -> DataFrame:
        rec = F.col("rec")
        return records.select("page_id", "position", F.lit(source).alias("source"),
                              C.text_value(J.field(rec, "id")).alias("record_id"),
                              C.timestamp_value(J.field(rec, field)).alias("value"))

    return times(S.issue_records(pages), "github", "updated_at").unionByName(
        times(S.charge_records(pages), "stripe", "created"))


def landed_records(pages: DataFrame) -> DataFrame:
    """Every element of every successful issue and charge page, with source and table."""
    issues = S.issue_elements(pages).select("page_id", "position", F.lit("github").alias("source"),
                                            F.lit("issues").alias("table_name"), "rec")
    charges = S.charge_elements(pages).select("page_id", "position", F.lit("stripe").alias("source"),
                                              F.lit("charges").alias("table_name"), "rec")
    return issues.unionByName(charges)


def conformance(pages: DataFrame) -> DataFrame:
    """Each landed record with its conformance status."""
    records = landed_records(pages)
    status = F.lit(None).cast("string")
    for (source, table), required in REQUIRED_FIELDS.items():
        mine = (F.col("source") == source) & (F.col("table_name") == table)
        status = F.when(mine, Q.conform_status(F.col("rec"), required)).otherwise(status)
    return records.withColumn("status", status)


def conform_landed_records(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Validates landed records against their required fields; rejected ones go to a quarantine table.

    The quarantine table (record JSON and reason) is written to ``quarantine``,
    by default a fresh folder below the session's work root.
    """
    checked = conformance(read_table(spark, root, "landed_pages"))
    Q.write_quarantine(checked.withColumn("rec", F.to_json("rec")),
                       quarantine or fresh_folder(spark, "quarantine"))
    return checked.select("page_id", "position", "source", "table_name", "status")


def page_continuations(spark: SparkSession, root: str) -> DataFrame:
    """For every successful page, where paging continues, or that it was the last page."""
    return S.page_continuations(read_table(spark, root, "landed_pages"))


def next_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Each landed table's next read cursor: the greatest cursor seen, less the source's look-back."""
    pages = read_table(spark, root, "landed_pages")
    issues = S.issue_records(pages).select(C.timestamp_value(J.field(F.col("rec"), "updated_at")).alias("c"))
    charges = S.charge_records(pages).select(C.timestamp_value(J.field(F.col("rec"), "created")).alias("c"))
    tickets = read_table(spark, root, "ticket_feed").select(
        C.zoned_iso_to_timestamp(F.col("updated_at")).alias("c"))
    crm = read_table(spark, root, "crm_changes").select(C.zoned_iso_to_timestamp(F.col("updated_at")).alias("c"))
    events = (mixpanel.parse_lines(read_table(spark, root, "export_lines")).where("is_good")
              .select(C.timestamp_value(mixpanel.prop("time")).alias("c")))
    metrics = cloudwatch.datapoints(read_table(spark, root, "metric_results"),
                                    read_table(spark, root, "metric_queries")).select(F.col("timestamp").alias("c"))
    cursors = [("github.issues", issues, github.LOOKBACK_SECONDS), ("stripe.charges", charges, 0),
               ("zendesk.tickets", tickets, 0), ("hubspot.crm", crm, 0), ("mixpanel.events", events, 0),
               ("cloudwatch.metrics", metrics, cloudwatch.LOOKBACK_SECONDS)]
    out = None
    for table_id, df, lookback in cursors:
        row = O.high_watermark(df, "c", lookback).select(F.lit(table_id).alias("table_id"), "max_cursor", "next_cursor")
        out = row if out is None else out.unionByName(row)
    return out


def audit_tables(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table audit of the landed change tables: keys, cursors, NULLs and duplicates."""
    specs = [("ticket_feed", ["id"], "updated_at"), ("crm_changes", ["object_type", "id"], "updated_at"),
             ("crm_archive", ["object_type", "id"], "archived_at"), ("ticket_events", ["id"], "created_at")]
    out = None
    for name, keys, cursor in specs:
        df = read_table(spark, root, name)
        ok = C.zoned_iso_to_timestamp(F.col(cursor)).isNotNull()
        row = Q.audit_table(df, name, keys, cursor, ok)
        out = row if out is None else out.unionByName(row)
    return out


def late_arrivals_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per table and UTC fetch day: rows, rows landing over a day late, and the largest and mean lag."""
    lags = (zendesk.late_rows(read_table(spark, root, "ticket_feed"), "ticket_feed")
            .unionByName(zendesk.late_rows(read_table(spark, root, "crm_changes"), "crm_changes"))
            .where(F.col("lag").isNotNull()))
    return lags.groupBy("table_name", utc_date(F.col("fetched_at")).alias("fetch_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_rows"),
        F.floor(F.max("lag")).cast("bigint").alias("max_lag_seconds"),
        F.avg("lag").alias("avg_lag_seconds"))


def landed_page_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per source table and UTC day: pages, pages whose request had been fetched before, records, and those seen in several versions.

    Versions are compared as JSON values, whatever the order of keys; a record
    counts from the day on which its second version came.
    """
    table = ["source", "table_name"]
    pages = read_table(spark, root, "landed_pages").where("status_code = 200").withColumn("day", utc_date(F.col("fetched_at")))
    place = F.struct("fetched_at", "page_id")
    first = pages.groupBy(*table, "request").agg(F.min(place).alias("first"))
    counted = pages.select(*table, "request", "day", place.alias("place")).join(first, [*table, "request"]).groupBy(*table, "day").agg(
        F.count("*").alias("pages"), F.count_if(F.col("place") > F.col("first")).alias("repeated_pages"))
    body = F.try_parse_json("body")
    elements = J.as_elements(F.when(F.col("source") == "stripe", J.field(body, "data")).otherwise(body))
    records = pages.select(*table, "day", F.explode(elements).alias("rec")).where(S.has_id(F.col("rec"))).select(
        *table, "day", C.text_value(J.field(F.col("rec"), "id")).alias("id"), F.sha2(C.text_value(F.col("rec")), 256).alias("version"))
    seen = records.groupBy(*table, "id", "version", "day").agg(F.lit(1).alias("x"))
    versions = seen.groupBy(*table, "id", "version").agg(F.min("day").alias("since"))
    nth = F.row_number().over(Window.partitionBy(*table, "id").orderBy("since"))
    second = versions.withColumn("nth", nth).where("nth = 2").select(*table, "id", "since")
    per_day = seen.select(*table, "id", "day").distinct().join(second, [*table, "id"], "left").groupBy(*table, "day").agg(
        F.count("*").alias("records"), F.count_if(F.col("day") >= F.col("since")).alias("multi_version_records"))
    zero = F.lit(0).cast("bigint")
    return counted.join(per_day, [*table, "day"], "left").select(
        *table, "day", "pages", "repeated_pages", *(F.coalesce(c, zero).alias(c) for c in ("records", "multi_version_records")))


# ---------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the jobs above return.

RECORD_TIMES_SQL = f"""
SELECT page_id, position, 'github' AS source, {jtext("json_extract(r, '$.id')")} AS record_id,
       {jts("json_extract(r, '$.updated_at')")} AS value FROM ({page_records("github", "issues")})
UNION ALL
SELECT page_id, position, 'stripe', {jtext("json_extract(r, '$.id')")},
       {jts("json_extract(r, '$.created')")} FROM ({page_records("stripe", "charges", "$.data")})
"""


def _status(required: list[str]) -> str:
    missing = " OR ".join(f"coalesce(json_type(json_extract(r, '$.{n}')), 'NULL') = 'NULL'" for n in required)
    return (f"CASE WHEN coalesce(json_type(r), 'NULL') <> 'OBJECT' THEN 'not_object' "
            f"WHEN len(json_keys(r)) = 0 THEN 'empty_object' WHEN {missing} THEN 'missing_required' ELSE 'ok' END")


CONFORM_SQL = f"""
SELECT page_id, position, 'github' AS source, 'issues' AS table_name, {_status(["id", "number"])} AS status
FROM ({page_elements("github", "issues")})
UNION ALL
SELECT page_id, position, 'stripe', 'charges', {_status(["id"])} FROM ({page_elements("stripe", "charges", "$.data")})
"""

CONTINUATIONS_SQL = """
SELECT page_id, source, nxt AS next, nxt IS NULL AS is_last FROM (
  SELECT page_id, source,
         CASE WHEN source = 'github' THEN
                CASE WHEN regexp_matches(link_header, '<([^>]*)>\\s*;\\s*rel="next"')
                     THEN regexp_extract(link_header, '<([^>]*)>\\s*;\\s*rel="next"', 1) END
              WHEN source = 'stripe' AND json_valid(body) AND json_extract(body, '$.has_more') = 'true'::JSON
                THEN json_extract_string(body, '$.data[-1].id') END AS nxt
  FROM landed_pages WHERE status_code = 200)
"""

_CURSORS = f"""
SELECT 'github.issues' AS table_id, {jts("json_extract(r, '$.updated_at')")} AS c
FROM ({page_records("github", "issues")})
UNION ALL SELECT 'stripe.charges', {jts("json_extract(r, '$.created')")} FROM ({page_records("stripe", "charges", "$.data")})
UNION ALL SELECT 'zendesk.tickets', {zoned_ts("updated_at")} FROM ticket_feed
UNION ALL SELECT 'hubspot.crm', {zoned_ts("updated_at")} FROM crm_changes
UNION ALL SELECT 'mixpanel.events', {jts("json_extract(j, '$.properties.time')")}
  FROM (SELECT CAST(line AS JSON) AS j FROM export_lines
        WHERE NOT regexp_matches(line, '^\\s*$') AND json_valid(line)) WHERE json_type(j) = 'OBJECT'
UNION ALL SELECT 'cloudwatch.metrics', CAST(r.timestamps[i] AS TIMESTAMPTZ)
  FROM metric_results r JOIN (SELECT DISTINCT request_id, query_id FROM metric_queries) q USING (request_id, query_id),
       range(1, least(len(r.timestamps), len(r."values")) + 1) t(i)
"""

NEXT_OFFSETS_SQL = f"""
SELECT table_id, max(c) AS max_cursor,
       max(c) - CASE WHEN table_id IN ('github.issues', 'cloudwatch.metrics') THEN INTERVAL 300 SECOND
                     ELSE INTERVAL 0 SECOND END AS next_cursor
FROM ({_CURSORS}) GROUP BY table_id
"""


def _audit(name: str, keys: list[str], cursor: str) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    full = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{name}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {any_null}) AS null_key_rows,
       (SELECT count(*) FROM {name} WHERE {full}) - (SELECT count(*) FROM (SELECT DISTINCT {key_list}
          FROM {name} WHERE {full})) AS duplicate_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeat_rows,
       count(*) FILTER (WHERE {cursor} IS NULL) AS null_cursor_rows,
       count(*) FILTER (WHERE {cursor} IS NOT NULL AND {zoned_ts(cursor)} IS NULL) AS bad_cursor_rows
FROM {name}"""


AUDIT_SQL = " UNION ALL ".join([
    _audit("ticket_feed", ["id"], "updated_at"), _audit("crm_changes", ["object_type", "id"], "updated_at"),
    _audit("crm_archive", ["object_type", "id"], "archived_at"), _audit("ticket_events", ["id"], "created_at")])

LATE_ARRIVALS_SQL = f"""
WITH l AS (
  SELECT 'ticket_feed' AS table_name, fetched_at, (epoch_us(fetched_at) - epoch_us({zoned_ts("updated_at")})) / 1e6 AS lag
  FROM ticket_feed
  UNION ALL
  SELECT 'crm_changes', fetched_at, (epoch_us(fetched_at) - epoch_us({zoned_ts("updated_at")})) / 1e6 FROM crm_changes)
SELECT table_name, CAST(fetched_at AS DATE) AS fetch_day, count(*) AS row_count,
       count(*) FILTER (WHERE lag > 86400) AS late_rows, CAST(floor(max(lag)) AS BIGINT) AS max_lag_seconds,
       avg(lag) AS avg_lag_seconds
FROM l WHERE lag IS NOT NULL GROUP BY ALL
"""
