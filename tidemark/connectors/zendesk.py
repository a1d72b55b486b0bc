"""Help-desk tables: tickets from the incremental export, and ticket audit events.

The ticket feed holds one row per fetched ticket version, in fetch order, with
repeats from overlapping reads and late rows.  Its sequence is ``updated_at``
(ISO text with 'Z' or an offset); ties go to ``generated_timestamp`` and then
to the latest ``fetched_at``.  A status of 'deleted' is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.connectors import objects as O
from tidemark.functions import coerce as C
from tidemark.functions import json as J
from tidemark.functions.times import seconds_between, utc_literal
from tidemark.operators import changes as K
from tidemark.operators import reshape as P
from tidemark.plans.publish import write_keyed, write_table
from tidemark.sources import pages as S
from tidemark.sqlcheck import iso_ts, jbool, jlong, jtext, jts, page_records, zoned_ts
from tidemark.tables import read_table

TICKET_KEYS = ["id"]
TICKET_TIEBREAK = ["generated_timestamp", "fetched_at"]
# Columns of the current-state ticket table.
TICKET_COLUMNS = ["id", "updated_at", "status", "priority", "subject", "requester_id",
                  "assignee_id", "organization_id", "generated_timestamp"]


def ticket_versions(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The feed with ``updated_at`` read as a UTC instant (NULL if missing or unparseable)."""
    cols = columns or feed.columns
    typed = feed.withColumn("updated_at", C.zoned_iso_to_timestamp(F.col("updated_at")))
    return typed.select(*[c for c in cols if c in typed.columns],
                        *[c for c in ("fetched_at",) if c not in cols])


def current_tickets(feed: DataFrame, columns: list[str] = TICKET_COLUMNS) -> DataFrame:
    """SCD type 1 of the ticket feed: one row per id, the greatest sequence winning."""
    versions = ticket_versions(feed, [*columns, "fetched_at"])
    state = K.current_state(versions, TICKET_KEYS, "updated_at", TICKET_TIEBREAK)
    return state.select(*columns)


def ticket_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every ticket from the incremental ticket export, landed as a table."""
    return write_table(spark, current_tickets(read_table(spark, root, "ticket_feed")), "tickets")


def ticket_history(spark: SparkSession, root: str) -> DataFrame:
    """Full version history (SCD type 2) of every ticket, with validity intervals.

    Rows with the same id and sequence collapse (all NULL sequences as one);
    a NULL-sequence version has no start and ends at the first real sequence.
    """
    feed = read_table(spark, root, "ticket_feed")
    versions = ticket_versions(feed, ["id", "updated_at", "status", "priority", "assignee_id",
                                      "generated_timestamp", "fetched_at"])
    hist = K.history(versions, TICKET_KEYS, "updated_at", TICKET_TIEBREAK)
    out = hist.select("id", "valid_from", "valid_to", "is_current", "status", "priority", "assignee_id")
    return write_table(spark, out, "ticket_history")


def ticket_status_dwell(spark: SparkSession, root: str, until: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """Total whole seconds each ticket spent in each status, from its version history.

    The last version of a ticket lasts until ``until``.
    """
    feed = read_table(spark, root, "ticket_feed")
    versions = ticket_versions(feed, ["id", "updated_at", "status", "generated_timestamp", "fetched_at"])
    versions = versions.where(F.col("updated_at").isNotNull())
    hist = K.history(versions, TICKET_KEYS, "updated_at", TICKET_TIEBREAK)
    end = F.coalesce(F.col("valid_to"), utc_literal(until))
    micros = F.unix_micros(end) - F.unix_micros(F.col("valid_from"))
    return (hist.groupBy("id", "status").agg(F.sum(micros).alias("_micros"))
            .select("id", "status", F.floor(F.col("_micros") / 1_000_000).cast("bigint").alias("seconds")))


def ticket_cursor_filter(spark: SparkSession, root: str, since: str = "2025-03-20T00:00:00Z",
                         keep_null: bool = False) -> DataFrame:
    """Ticket versions at or after a cursor, as an incremental read selects them."""
    feed = read_table(spark, root, "ticket_feed").select("id", "updated_at", "generated_timestamp", "fetched_at")
    typed = feed.withColumn("updated_at", C.zoned_iso_to_timestamp(F.col("updated_at")))
    return P.cursor_filter(typed, "updated_at", utc_literal(since), keep_null=keep_null)


def normalize_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Raw ticket cursor text as whole epoch seconds (0 if unparseable) and canonical ISO text."""
    feed = read_table(spark, root, "ticket_feed").select("id", "updated_at")
    seconds, iso = C.normalize_cursor(F.col("updated_at"))
    return feed.select("id", "updated_at", seconds.alias("cursor_seconds"), iso.alias("cursor_iso"))


def ticket_comments(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Ticket comments taken from the ``Comment`` children of audit events, merged into the table at ``destination``.

    Child fields override the event's where the child's value is not NULL.
    Exact repeats of an event count once.
    """
    return write_keyed(spark, comments_of(read_table(spark, root, "ticket_events")), "ticket_comments", ["event_id", "id"],
                       ["updated_at", "created_at"], destination=destination)


def comments_of(events: DataFrame) -> DataFrame:
    """The comments inside audit events, each once."""
    comments = P.explode_children(
        events, "child_events", F.col("_child.event_type") == "Comment",
        inherit={"created_at": "created_at"},
        child_fields=["id", "author_id", "body", "public", "created_at"],
        parent_fields={"event_id": "id", "ticket_id": "ticket_id", "updated_at": "updated_at"})
    typed = comments.select(
        "id", "event_id", "ticket_id", "author_id", "body", "public",
        C.zoned_iso_to_timestamp(F.col("created_at")).alias("created_at"),
        C.zoned_iso_to_timestamp(F.col("updated_at")).alias("updated_at"))
    return typed.dropDuplicates(["event_id", "id"])


def ticket_first_replies(spark: SparkSession, root: str) -> DataFrame:
    """How long every ticket waited for its first public comment by someone who never was its requester."""
    feed = read_table(spark, root, "ticket_feed")
    tickets = feed.groupBy(F.col("id").alias("ticket_id")).agg(F.min(C.zoned_iso_to_timestamp(F.col("created_at"))).alias("created_at"))
    comments = F.filter("child_events", lambda c: (c["event_type"] == "Comment") & c["public"])
    said = read_table(spark, root, "ticket_events").select("ticket_id", "updater_id", "created_at", F.explode(comments).alias("c")).select(
        "ticket_id", F.coalesce("c.author_id", "updater_id").alias("requester_id"),
        C.zoned_iso_to_timestamp(F.coalesce("c.created_at", "created_at")).alias("at")).where("requester_id is not null and at is not null")
    requesters = feed.where("requester_id is not null").select(F.col("id").alias("ticket_id"), "requester_id").distinct()
    replies = said.join(requesters, ["ticket_id", "requester_id"], "left_anti").select("ticket_id", "at")
    later = F.when(F.col("at") > F.col("created_at"), F.col("at"))
    found = tickets.join(replies, "ticket_id", "left").groupBy("ticket_id", "created_at").agg(F.min(later).alias("first_reply_at"))
    return found.withColumn("wait_seconds", F.floor(seconds_between(F.col("first_reply_at"), F.col("created_at"))).cast("bigint"))


def zendesk_paged_tables(spark: SparkSession, root: str) -> DataFrame:
    """Current help-center articles and topics, brands and groups."""
    found = O.typed_objects(spark, root, "zendesk", ["articles", "brands", "groups", "topics"], """
        id bigint NOT NULL, name string, description string, created_at string, updated_at string""")
    return write_table(spark, found.select("table_name", "id", "name", "description", *(
        C.iso_to_timestamp(F.col(c)).alias(c) for c in ("created_at", "updated_at"))), "help_center")


def ticket_event_children(spark: SparkSession, root: str) -> DataFrame:
    """Audit events of every known ticket, stamped with the parent ticket key.

    Parents are the distinct ticket ids of the feed; events of unknown tickets
    are dropped and repeated events count once.
    """
    parents = read_table(spark, root, "ticket_feed").select(F.col("id").alias("ticket_id")).distinct()
    events = read_table(spark, root, "ticket_events").select(
        "id", "ticket_id", "created_at",
        F.coalesce(F.size("child_events"), F.lit(0)).alias("child_count"))
    events = events.withColumn("child_count", F.greatest(F.col("child_count"), F.lit(0)).cast("bigint"))
    children = P.attach_to_parents(events, parents, "ticket_id")
    return (children.dropDuplicates(["id"])
            .select("ticket_id", F.col("id").alias("event_id"),
                    C.zoned_iso_to_timestamp(F.col("created_at")).alias("created_at"), "child_count"))


def late_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Per-row lag in seconds between the fetch and the record's own update time."""
    updated = C.zoned_iso_to_timestamp(F.col("updated_at"))
    return df.select(F.lit(table_name).alias("table_name"), "fetched_at",
                     seconds_between(F.col("fetched_at"), updated).alias("lag"))


# ---------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_TS = zoned_ts("updated_at")

CURRENT_TICKETS_SQL = f"""
WITH v AS (SELECT *, {_TS} AS seq FROM ticket_feed)
SELECT id, seq AS updated_at, status, priority, subject, requester_id, assignee_id,
       organization_id, generated_timestamp
FROM v
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST,
        generated_timestamp DESC NULLS LAST, fetched_at DESC NULLS LAST, status DESC NULLS LAST,
        priority DESC NULLS LAST, subject DESC NULLS LAST, requester_id DESC NULLS LAST,
        assignee_id DESC NULLS LAST, organization_id DESC NULLS LAST) = 1
"""

TICKET_VERSIONS_SQL = f"""
WITH v AS (SELECT *, {_TS} AS seq FROM ticket_feed),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, seq
      ORDER BY generated_timestamp DESC NULLS LAST, fetched_at DESC NULLS LAST, status DESC NULLS LAST,
      priority DESC NULLS LAST, assignee_id DESC NULLS LAST) = 1)
SELECT id, seq AS valid_from, lead(seq) OVER (PARTITION BY id ORDER BY seq ASC NULLS FIRST) AS valid_to,
       lead(seq) OVER (PARTITION BY id ORDER BY seq ASC NULLS FIRST) IS NULL AS is_current,
       status, priority, assignee_id
FROM c
"""

STATUS_DWELL_SQL = f"""
WITH v AS (SELECT *, {_TS} AS seq FROM ticket_feed),
c AS (SELECT * FROM v WHERE seq IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, seq
      ORDER BY generated_timestamp DESC NULLS LAST, fetched_at DESC NULLS LAST, status DESC NULLS LAST) = 1),
d AS (SELECT id, status, seq, coalesce(lead(seq) OVER (PARTITION BY id ORDER BY seq),
             TIMESTAMPTZ '2025-04-01 00:00:00+00') AS e FROM c)
SELECT id, status, CAST(floor(sum(epoch_us(e) - epoch_us(seq)) / 1000000) AS BIGINT) AS seconds
FROM d GROUP BY id, status
"""

CURSOR_FILTER_SQL = f"""
SELECT id, {_TS} AS updated_at, generated_timestamp, fetched_at FROM ticket_feed
WHERE {_TS} >= TIMESTAMPTZ '2025-03-20 00:00:00+00'
"""

NORMALIZED_CURSORS_SQL = f"""
WITH v AS (SELECT id, updated_at, {iso_ts("updated_at")} AS ts FROM ticket_feed)
SELECT id, updated_at, coalesce(CAST(floor(epoch(ts)) AS BIGINT), 0) AS cursor_seconds,
       CASE WHEN ts IS NOT NULL AND floor(epoch(ts)) <> 0
            THEN strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') END AS cursor_iso
FROM v
"""

TICKET_COMMENTS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) * FROM ticket_events),
c AS (SELECT id AS event_id, ticket_id, created_at AS e_created, updated_at AS e_updated,
             unnest(child_events) AS ch FROM e)
SELECT DISTINCT ON (event_id, ch.id) ch.id AS id, event_id, ticket_id, ch.author_id AS author_id,
       ch.body AS body, ch.public AS public,
       {zoned_ts("coalesce(ch.created_at, e_created)")} AS created_at, {zoned_ts("e_updated")} AS updated_at
FROM c WHERE ch.event_type = 'Comment'
"""

EVENT_CHILDREN_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) * FROM ticket_events
           WHERE ticket_id IN (SELECT id FROM ticket_feed))
SELECT ticket_id, id AS event_id, {zoned_ts("created_at")} AS created_at,
       CAST(coalesce(len(child_events), 0) AS BIGINT) AS child_count
FROM e
"""


# Incremental exports besides tickets, each an array under the table's name.
OTHER_EXPORTS = ["users", "organizations"]


def zendesk_other_incremental(spark: SparkSession, root: str, start_time: int = 0) -> DataFrame:
    """Current help-desk users and organizations from their incremental exports since ``start_time``.

    ``start_time`` is in epoch seconds, as the export's cursor is.
    """
    pages, rec = read_table(spark, root, "object_pages"), F.col("rec")
    found = [S.object_elements(pages, "zendesk", name, name).withColumn("table_name", F.lit(name)) for name in OTHER_EXPORTS]
    typed = found[0].unionByName(found[1]).where(S.has_id(rec)).select(
        "table_name", C.long_value(J.field(rec, "id")).alias("id"),
        *(C.text_value(J.field(rec, c)).alias(c) for c in ["name", "email", "role", "external_id"]),
        *(C.boolean_value(J.field(rec, c)).alias(c) for c in ["active", "suspended"]),
        F.transform(J.as_elements(J.field(rec, "tags")), C.text_value).alias("tags"),
        *(C.timestamp_value(J.field(rec, c)).alias(c) for c in ["created_at", "updated_at"]), "fetched_at", "page_id", "position")
    typed = typed.where(F.col("updated_at").isNull() | (F.col("updated_at") >= F.timestamp_seconds(F.lit(int(start_time)))))
    state = K.latest_per_key(typed, ["table_name", "id"], ["updated_at", "fetched_at", "page_id", "position"])
    return write_table(spark, state.drop("fetched_at", "page_id", "position"), "users_and_organizations")


def _r(key: str) -> str:
    return f"json_extract(r, '$.{key}')"


OTHER_INCREMENTAL_SQL = " UNION ALL ".join(f"""
(SELECT '{name}' AS table_name, {jlong(_r("id"))} AS id,
        {", ".join(f"{jtext(_r(c))} AS {c}" for c in ["name", "email", "role", "external_id"])},
        {", ".join(f"{jbool(_r(c))} AS {c}" for c in ["active", "suspended"])},
        CASE WHEN json_type({_r("tags")}) = 'ARRAY' THEN
             list_transform(CAST({_r("tags")} AS JSON[]), lambda e: {jtext("e")}) END AS tags,
        {", ".join(f"{jts(_r(c))} AS {c}" for c in ["created_at", "updated_at"])}
 FROM ({page_records("zendesk", name, f"$.{name}", "object_pages")})
 QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
         fetched_at DESC NULLS LAST, page_id DESC, position DESC) = 1)""" for name in OTHER_EXPORTS)


# Statuses in which a ticket counts as done; leaving them for an active status is a reopen.
DONE_STATUSES = ["solved", "closed"]
ACTIVE_STATUSES = ["new", "open", "pending", "hold"]


def ticket_reopens(spark: SparkSession, root: str) -> DataFrame:
    """Tickets reopened after being solved or closed, with how often and when last.

    Each version of the history is joined to the version that follows it
    (same id, its ``valid_from`` equal to this ``valid_to``): an equi-join, so
    no single task holds all versions of a busy ticket.
    """
    feed = read_table(spark, root, "ticket_feed")
    versions = ticket_versions(feed, ["id", "updated_at", "status", "generated_timestamp", "fetched_at"])
    hist = K.history(versions.where(F.col("updated_at").isNotNull()), TICKET_KEYS, "updated_at", TICKET_TIEBREAK)
    before = hist.select("id", F.col("valid_to").alias("at"), F.col("status").alias("from_status")) \
        .where(F.col("at").isNotNull())
    after = hist.select(F.col("id").alias("_id"), F.col("valid_from").alias("_at"), F.col("status").alias("to_status"))
    moves = before.join(after, (F.col("id") == F.col("_id")) & (F.col("at") == F.col("_at")))
    reopened = moves.where(F.col("from_status").isin(DONE_STATUSES) & F.col("to_status").isin(ACTIVE_STATUSES))
    return reopened.groupBy("id").agg(F.count("*").alias("reopens"), F.max("at").alias("last_reopened_at"))


TICKET_REOPENS_SQL = f"""
WITH v AS (SELECT *, {_TS} AS seq FROM ticket_feed),
c AS (SELECT * FROM v WHERE seq IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, seq
      ORDER BY generated_timestamp DESC NULLS LAST, fetched_at DESC NULLS LAST, status DESC NULLS LAST) = 1),
m AS (SELECT id, seq, status, lag(status) OVER (PARTITION BY id ORDER BY seq) AS prev FROM c)
SELECT id, count(*) AS reopens, max(seq) AS last_reopened_at FROM m
WHERE prev IN ('solved', 'closed') AND status IN ('new', 'open', 'pending', 'hold') GROUP BY id
"""


FIRST_REPLIES_SQL = f"""
WITH t AS (SELECT id, min({zoned_ts("created_at")}) AS created_at, list(requester_id) FILTER (WHERE requester_id IS NOT NULL) AS requesters
    FROM ticket_feed GROUP BY id),
c AS (SELECT ticket_id, updater_id, created_at AS event_at, unnest(child_events) AS c FROM ticket_events),
r AS (SELECT ticket_id, coalesce(c.author_id, updater_id) AS author, {zoned_ts("coalesce(c.created_at, event_at)")} AS at
    FROM c WHERE c.event_type = 'Comment' AND c.public),
f AS (SELECT t.id, min(r.at) AS at FROM t JOIN r ON r.ticket_id = t.id
    WHERE r.author IS NOT NULL AND NOT coalesce(list_contains(t.requesters, r.author), false) AND r.at > t.created_at GROUP BY t.id)
SELECT t.id AS ticket_id, t.created_at, f.at AS first_reply_at,
       CAST(floor((epoch_us(f.at) - epoch_us(t.created_at)) / 1000000) AS BIGINT) AS wait_seconds
FROM t LEFT JOIN f USING (id)
"""
