"""Streaming ingestion jobs: raw feeds read as streams, landed exactly once.

Every job takes a streaming DataFrame of raw rows (for instance
``spark.readStream.schema(s).parquet(landing_folder)``), a target folder and
a checkpoint folder, and returns the started query.  Offsets live in the
checkpoint, so a stopped job resumes where it stopped; a batch that failed is
replayed, and a replay changes nothing.  No watermark is
used: late rows are never dropped, because the keyed tables order changes by
their own sequence, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.connectors import cloudwatch, github, mixpanel, zendesk
from tidemark.functions import coerce as C
from tidemark.operators import changes as K
from tidemark.sources import pages as S
from tidemark.streaming.state import ChangeLog, HistoryTable, KeyedTable


def _start(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Waits until an available-now query has processed everything, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ help-desk tickets

TICKET_STREAM_COLUMNS = ["id", "updated_at", "status", "priority", "assignee_id", "generated_timestamp"]


def ticket_table(target: str) -> KeyedTable:
    return KeyedTable(target, ["id"], ["updated_at", "generated_timestamp", "fetched_at"])


def apply_ticket_stream(feed: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Upserts each micro-batch of the ticket feed into the current-state table at ``target``."""
    versions = zendesk.ticket_versions(feed, [*TICKET_STREAM_COLUMNS, "fetched_at"])
    return _start(versions.writeStream.foreachBatch(ticket_table(target).batch_writer()), checkpoint, **kw)


# ---------------------------------------------------------------------- CRM

CRM_KEYS = ["object_type", "id"]


def crm_table(target: str) -> KeyedTable:
    return KeyedTable(target, CRM_KEYS, ["updated_at", K.DELETE_FLAG, "fetched_at"], deleted=K.DELETE_FLAG)


def apply_crm_streams(changes: DataFrame, archive: DataFrame, target: str, checkpoint: str,
                      **kw) -> StreamingQuery:
    """Maintains CRM current state from a change stream and a delete stream.

    Both streams feed one query, so one checkpoint stores the offsets of
    both; deletes are kept as tombstones across batches.
    """
    ups = changes.select(*CRM_KEYS, C.zoned_iso_to_timestamp(F.col("updated_at")).alias("updated_at"),
                         "fetched_at", F.lit(False).alias(K.DELETE_FLAG))
    dels = archive.select(*CRM_KEYS, C.zoned_iso_to_timestamp(F.col("archived_at")).alias("updated_at"),
                          "fetched_at", F.lit(True).alias(K.DELETE_FLAG))
    feed = ups.unionByName(dels)
    return _start(feed.writeStream.foreachBatch(crm_table(target).batch_writer()), checkpoint, **kw)


# ------------------------------------------------------------ event export

def _events(lines: DataFrame) -> DataFrame:
    good = mixpanel.parse_lines(lines).where("is_good")
    return good.select("line_id", *mixpanel.event_columns())


def append_event_stream(lines: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Appends every good export line as an event row; the file sink commits each batch once."""
    events = _events(lines).select("line_id", "insert_id", "event", "time")
    return _start(events.writeStream.format("parquet").option("path", target), checkpoint, **kw)


def dedup_table(target: str) -> KeyedTable:
    return KeyedTable(target, ["insert_id"], ["_first"])


def dedupe_event_stream(lines: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keeps the first line (smallest line id) of every insert id, however late its repeat arrives.

    Seen insert ids live in the keyed table, so they are remembered across
    batches and restarts without a watermark.
    """
    events = (_events(lines).where(F.col("insert_id").isNotNull())
              .select("insert_id", "line_id", "event", "time", (-F.col("line_id")).alias("_first")))
    return _start(events.writeStream.foreachBatch(dedup_table(target).batch_writer()), checkpoint, **kw)


# ---------------------------------------------------------------- issue pages

def issue_table(target: str) -> KeyedTable:
    return KeyedTable(target, ["id"], ["updated_at", "fetched_at", "page_id", "position"])


def issue_updates(pages: DataFrame) -> DataFrame:
    """Typed issue records of landed pages; error pages, non-objects and id-less records skipped."""
    return github.typed_issues(S.issue_records(pages), ["id", "updated_at", "state"])


def apply_issue_page_stream(pages: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Current issue state from landed issue pages read as a stream, batch by batch."""
    return _start(issue_updates(pages).writeStream.foreachBatch(issue_table(target).batch_writer()),
                  checkpoint, **kw)


# -------------------------------------------------------------------- metrics

POINT_KEY = ["namespace", "metric_name", "statistic", "region", "dim_entries", "timestamp"]


def _points(results: DataFrame, queries: DataFrame) -> DataFrame:
    return cloudwatch.datapoints(results, queries).select(*POINT_KEY, "value", "fetched_at", "result_id")


def point_table(target: str) -> KeyedTable:
    return KeyedTable(target, POINT_KEY, ["fetched_at", "result_id"])


def land_metric_stream(results: DataFrame, queries: DataFrame, target: str, checkpoint: str,
                       **kw) -> StreamingQuery:
    """Lands each metric point once: a re-read overlap replaces, never duplicates, a point."""
    return _start(_points(results, queries).writeStream.foreachBatch(point_table(target).batch_writer()),
                  checkpoint, **kw)


ROLLUP_SERIES = ["namespace", "metric_name", "region", "dim_entries"]


def metric_rollups(spark: SparkSession, points_target: str, period: int = cloudwatch.DEFAULT_PERIOD) -> DataFrame:
    """Period rollups of all points that ``land_metric_stream`` has landed, late ones included."""
    latest = point_table(points_target).winners(spark, [*ROLLUP_SERIES, "timestamp"], ["value"])
    return cloudwatch.rollup(latest, ROLLUP_SERIES, cloudwatch.rollup_period(period))


# ------------------------------------------------------- history across batches

def crm_history_table(target: str) -> HistoryTable:
    return HistoryTable(target, CRM_KEYS, "updated_at", ["fetched_at"])


def crm_history_stream(changes: DataFrame, archive: DataFrame, target: str, checkpoint: str,
                       **kw) -> StreamingQuery:
    """CRM history (SCD type 2) kept current from the change and archive streams."""
    ups = changes.select(*CRM_KEYS, C.zoned_iso_to_timestamp(F.col("updated_at")).alias("updated_at"),
                         "fetched_at", "properties", F.lit(False).alias(K.DELETE_FLAG))
    dels = archive.select(*CRM_KEYS, C.zoned_iso_to_timestamp(F.col("archived_at")).alias("updated_at"),
                          "fetched_at", F.lit(None).cast("map<string,string>").alias("properties"),
                          F.lit(True).alias(K.DELETE_FLAG))
    return _start(ups.unionByName(dels).writeStream.foreachBatch(crm_history_table(target).batch_writer()), checkpoint, **kw)


# ------------------------------------------------------------ branch listings

def land_branch_listings(listings: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Collects full branch listings as their rows arrive."""
    rows = listings.select("snapshot_id", *github.BRANCH_KEYS, *github.BRANCH_TRACKED)
    return _start(rows.writeStream.foreachBatch(ChangeLog(target).append), checkpoint, **kw)


def branch_history(spark: SparkSession, target: str, arriving: bool = False) -> DataFrame:
    """Version history of branches after the listings that have landed.

    While rows are still ``arriving``, the newest listing is held back, as it
    may not be complete: branches that haven't come yet would look deleted.
    """
    listings = ChangeLog(target).read(spark)
    if arriving:
        newest = listings.agg(F.max("snapshot_id").alias("newest"))
        listings = listings.join(F.broadcast(newest), F.col("snapshot_id") < F.col("newest")).drop("newest")
    return github.branch_versions(listings)
