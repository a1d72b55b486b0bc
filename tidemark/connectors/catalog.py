"""The catalogued tables that have landed data, with the reader that types each one.

Readers give typed changes only; the SCD type, keys and sequence chosen in
the catalog are applied when landing, never passed to the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.connectors import cloudwatch, github, hubspot, mixpanel, stripe, zendesk
from tidemark.operators import changes as K
from tidemark.plans.ingest import Destinations, Feed, Reader, land, land_catalog, landed_table, plan_rows, resolve_plan
from tidemark.session import fresh_folder
from tidemark.sources import pages as S
from tidemark.tables import read_table


def _issues(root: str) -> Feed:
    return Feed("landed_pages", lambda pages: github.typed_issues(S.issue_records(pages)),
                tiebreak=["fetched_at", "page_id", "position"])


def _charges(root: str) -> Feed:
    return Feed("landed_pages", lambda pages: stripe.typed_charges(S.charge_records(pages, with_text=True)),
                tiebreak=["fetched_at", "page_id", "position"])


def _branches(root: str) -> Feed:
    return Feed("branch_snapshots", lambda rows: rows.select("snapshot_id", *github.BRANCH_KEYS, *github.BRANCH_TRACKED),
                version="snapshot_id", tracked=github.BRANCH_TRACKED)


def _events(root: str) -> Feed:
    def typed(lines: DataFrame) -> DataFrame:
        return mixpanel.parse_lines(lines).where("is_good").select(
            "line_id", *mixpanel.event_columns(), mixpanel.custom_properties().alias("custom_properties"))
    return Feed("export_lines", typed, sequence_columns={"properties.time": "time"})


def _tickets(root: str) -> Feed:
    return Feed("ticket_feed", lambda rows: zendesk.ticket_versions(rows, [*zendesk.TICKET_COLUMNS, "fetched_at"]),
                tiebreak=["updated_at", "fetched_at"])


def _comments(root: str) -> Feed:
    return Feed("ticket_events", zendesk.comments_of, tiebreak=["created_at"])


def _metrics(root: str) -> Feed:
    def typed(results: DataFrame) -> DataFrame:
        queries = read_table(results.sparkSession, root, "metric_queries")
        return cloudwatch.with_dimensions(cloudwatch.datapoints(results, queries))
    return Feed("metric_results", typed)


def _crm(object_type: str) -> Reader:
    def reader(root: str) -> Feed:
        of_type = F.col("object_type") == object_type
        return Feed("crm_changes", lambda rows: hubspot.typed_changes(rows).where(of_type),
                    "crm_archive", lambda rows: hubspot.typed_archives(rows).where(of_type)
                    .withColumnRenamed("archived_at", "updated_at"),
                    sequence_columns={"updatedAt": "updated_at"}, tiebreak=["fetched_at"])
    return reader


READERS = {
    "github.issues": _issues,
    "github.branches": _branches,
    "stripe.charges": _charges,
    "mixpanel.events": _events,
    "zendesk.tickets": _tickets,
    "zendesk.ticket_comments": _comments,
    "cloudwatch.metrics": _metrics,
    "hubspot.contacts": _crm("contacts"),
    "hubspot.companies": _crm("companies"),
    "hubspot.deals": _crm("deals"),
    "hubspot.tickets": _crm("tickets"),
}


def ingest_all_tables(spark: SparkSession, root: str, destinations: str | None = None) -> DataFrame:
    """Lands every catalogued table with data in its own mode and reports the resolved plan.

    Tables land below ``destinations`` (by default a fresh folder under the
    session's work root); an unknown ingestion type is reported as rejected.
    """
    dest = Destinations(destinations or fresh_folder(spark, "destinations"))
    return land_catalog(spark, read_table(spark, root, "connector_tables"), root, READERS, dest, strict=False)


def full_refresh_tickets(spark: SparkSession, root: str, destinations: str | None = None) -> DataFrame:
    """Rebuilds the ticket tables from the whole feed in a new generation of the catalogued destination.

    The new generation starts with no offsets, so nothing an earlier run left
    (rows or stored offsets) survives in what readers see.  Returns the current
    state, derived from the changes that landed.
    """
    dest = Destinations(destinations or fresh_folder(spark, "destinations"))
    catalog = read_table(spark, root, "connector_tables").where("table_id = 'zendesk.tickets'")
    for plan in plan_rows(resolve_plan(catalog)):
        dest.new_generation(spark, plan.folder)
        landed = landed_table(plan, _tickets(root), land(spark, plan, root, _tickets(root), dest))
    changes = landed.log.read(spark).select("id", "updated_at", "status", "generated_timestamp", "fetched_at", "priority", "assignee_id")
    state = K.latest_per_key(changes, ["id"], ["updated_at", *zendesk.TICKET_TIEBREAK])
    return state.select("id", "updated_at", "status", "generated_timestamp")


INGEST_PLAN_SQL = """
SELECT table_id,
       CASE WHEN coalesce(upper(trim(scd_type)), 'SCD_TYPE_1') = 'APPEND_ONLY' THEN 'append'
            ELSE coalesce(ingestion_type, 'cdc') END AS mode,
       coalesce(upper(trim(scd_type)), 'SCD_TYPE_1') AS scd_type,
       coalesce(key_override, primary_keys) AS keys,
       coalesce(sequence_override, cursor_field) AS sequence,
       coalesce(destination, table_name) AS destination,
       CASE WHEN (CASE WHEN coalesce(upper(trim(scd_type)), 'SCD_TYPE_1') = 'APPEND_ONLY' THEN 'append'
                       ELSE coalesce(ingestion_type, 'cdc') END)
                 NOT IN ('cdc', 'cdc_with_deletes', 'snapshot', 'append') THEN 'rejected'
            WHEN dataset IS NULL THEN 'no_data' ELSE 'landed' END AS status
FROM connector_tables
"""

FULL_REFRESH_SQL = f"SELECT id, updated_at, status, generated_timestamp FROM ({zendesk.CURRENT_TICKETS_SQL})"
