"""Landing every catalogued table in its own mode, and full refreshes.

The catalog (``connector_tables``) lists each source table with its primary
keys, cursor and ingestion type, and optional user overrides of keys,
sequence, SCD type and destination.  Resolution rules:

* user keys and sequence override the connector's;
* a missing ingestion type means ``cdc``;
* the SCD type is trimmed and upper-cased, ``SCD_TYPE_1`` when missing;
* ``APPEND_ONLY`` forces ``append`` and reads no delete feed;
* the destination defaults to the table name;
* an unknown ingestion type is rejected, never silently skipped.

The SCD type, keys and sequence are landing options: they are never passed to
the source reader.  Each table is followed by a file stream whose
checkpoint keeps one offset per feed, so a rerun reads exactly what has arrived
since, however old its rows are.  Changes go to a log from which current state
(type 1) and history (type 2) are derived when read; it can take a batch twice.
A file that was written again since it landed is merged again as a whole.
Appended tables are written by Spark's file sink, which commits each batch
once; there a file that changed is an error, as its old rows can't be told from
its new ones.  Snapshot tables are computed anew from all listings; a log names
the latest finished run.  A listing that contradicts itself is left out and reported.

Destinations are never deleted.  A full refresh writes a new generation of
the table and starts new offsets; readers follow the latest generation in the
append-only generation log.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators import changes as K
from tidemark.streaming.state import HistoryTable, KeyedTable
from tidemark.tables import path_exists, read_table, stream_table, table_files

MODES = ["cdc", "cdc_with_deletes", "snapshot", "append"]
DEFAULT_SCD = "SCD_TYPE_1"


def resolve_plan(catalog: DataFrame) -> DataFrame:
    """The resolved landing plan: one row per catalogued table."""
    scd = F.coalesce(F.upper(F.trim(F.col("scd_type"))), F.lit(DEFAULT_SCD))
    mode = F.when(scd == "APPEND_ONLY", F.lit("append")).otherwise(F.coalesce(F.col("ingestion_type"), F.lit("cdc")))
    status = (F.when(~mode.isin(MODES), F.lit("rejected"))
              .when(F.col("dataset").isNull(), F.lit("no_data"))
              .otherwise(F.lit("landed")))
    return catalog.select(
        "table_id", mode.alias("mode"), scd.alias("scd_type"),
        F.coalesce(F.col("key_override"), F.col("primary_keys")).alias("keys"),
        F.coalesce(F.col("sequence_override"), F.col("cursor_field")).alias("sequence"),
        F.coalesce(F.col("destination"), F.col("table_name")).alias("destination"),
        status.alias("status"), "dataset")


@dataclass
class TablePlan:
    table_id: str
    mode: str
    scd_type: str
    keys: list[str]
    sequence: str | None
    destination: str
    status: str
    dataset: str | None = None

    @property
    def folder(self) -> str:
        """Where the table lies: per source, as two sources may name the same destination."""
        return f"{self.table_id.split('.')[0]}/{self.destination}"


@dataclass
class Feed:
    """How to read one table: the raw tables of its changes and deletes, and how to type their rows.

    ``sequence_columns`` maps a catalog cursor name to the typed column that
    holds it; ``version`` names the listing column of snapshot feeds.
    """
    table: str
    changes: Callable[[DataFrame], DataFrame]
    delete_table: str | None = None
    deletes: Callable[[DataFrame], DataFrame] | None = None
    sequence_columns: dict[str, str] = field(default_factory=dict)
    tiebreak: list[str] = field(default_factory=list)
    version: str | None = None
    tracked: list[str] = field(default_factory=list)


Reader = Callable[[str], Feed]


def plan_rows(plan: DataFrame) -> list[TablePlan]:
    """The plan on the driver: one row per catalogued table."""
    return [TablePlan(r.table_id, r.mode, r.scd_type, list(r.keys), r.sequence, r.destination, r.status, r.dataset)
            for r in plan.toLocalIterator()]


class Destinations:
    """Landed tables below one root: generations, runs and data."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._generations: dict[str, str] = {}

    def _read(self, spark: SparkSession, path: str) -> DataFrame | None:
        return spark.read.parquet(path) if path_exists(spark, path) else None

    def generation(self, spark: SparkSession, name: str) -> str:
        if name not in self._generations:
            log = self._read(spark, f"{self.root}/{name}/_generations")
            if log is None:
                return self.new_generation(spark, name)
            latest = log.orderBy(F.col("started").desc(), F.col("generation").desc()).first()
            self._generations[name] = latest["generation"]
        return self._generations[name]

    def new_generation(self, spark: SparkSession, name: str) -> str:
        gen = uuid.uuid4().hex
        spark.createDataFrame([(gen,)], "generation string").withColumn("started", F.current_timestamp()) \
            .write.mode("append").parquet(f"{self.root}/{name}/_generations")
        self._generations[name] = gen
        return gen

    def path(self, spark: SparkSession, name: str) -> str:
        return f"{self.root}/{name}/gen={self.generation(spark, name)}"

    def latest_run(self, spark: SparkSession, name: str) -> str | None:
        """The folder of the latest finished run of a snapshot table."""
        base = self.path(spark, name)
        log = self._read(spark, f"{base}/_runs")
        return None if log is None else f"{base}/runs/{log.orderBy(F.col('finished').desc()).first()['run']}"

    def record_run(self, spark: SparkSession, name: str, run: str) -> None:
        (spark.createDataFrame([(run,)], "run string").withColumn("finished", F.current_timestamp())
         .write.mode("append").parquet(f"{self.path(spark, name)}/_runs"))


def land(spark: SparkSession, plan: TablePlan, root: str, feed: Feed, dest: Destinations) -> str:
    """Lands what has arrived for one table since the last run, in its mode; returns the table's folder."""
    if plan.mode not in MODES:
        raise ValueError(f"{plan.table_id}: unknown ingestion type {plan.mode!r}")
    base = dest.path(spark, plan.folder)
    seq = feed.sequence_columns.get(plan.sequence or "", plan.sequence)
    if plan.mode == "snapshot":
        compute = K.snapshot_history if plan.scd_type == "SCD_TYPE_2" else K.snapshot_current
        run = uuid.uuid4().hex
        listings, refused = K.consistent_listings(feed.changes(read_table(spark, root, feed.table)), feed.version, plan.keys, feed.tracked)
        refused.write.parquet(f"{base}/refused/{run}")
        compute(listings, feed.version, plan.keys, feed.tracked).write.parquet(f"{base}/runs/{run}")
        dest.record_run(spark, plan.folder, run)
        return base
    arrived, files = stream_table(spark, root, feed.table), f"{base}/_offsets/files"
    changed = changed_files(spark, root, feed.table, files)
    if plan.mode == "append":
        if changed:
            raise ValueError(f"{plan.table_id}: files that had landed were written again: {changed}")
        _drain(feed.changes(arrived).writeStream.format("parquet").option("path", f"{base}/data"), f"{base}/_offsets/changes")
        table_files(spark, root, feed.table).write.mode("append").parquet(files)
        return base
    table = landed_table(plan, feed, base)
    if changed:
        again = K.unify_changes(feed.changes(spark.read.parquet(*changed)), None, plan.keys, seq)
        table.merge(again, f"changed-{uuid.uuid4().hex}")
    if plan.mode == "cdc_with_deletes" and feed.deletes:
        deleted = changed_files(spark, root, feed.delete_table, f"{files}-deletes")
        if deleted:
            none = feed.changes(read_table(spark, root, feed.table).limit(0))
            again = K.unify_changes(none, feed.deletes(spark.read.parquet(*deleted)), plan.keys, seq)
            table.merge(again, f"changed-{uuid.uuid4().hex}")
        # One stream over both feeds: its checkpoint keeps an offset for each, and a batch is merged once.
        gone = feed.deletes(stream_table(spark, root, feed.delete_table))
        merging = K.unify_changes(feed.changes(arrived), gone, plan.keys, seq).writeStream.foreachBatch(table.batch_writer())
    else:
        merging = arrived.writeStream.foreachBatch(
            lambda rows, epoch: table.merge(K.unify_changes(feed.changes(rows), None, plan.keys, seq), epoch))
    _drain(merging, f"{base}/_offsets/changes")
    table_files(spark, root, feed.table).write.mode("append").parquet(files)
    if plan.mode == "cdc_with_deletes" and feed.deletes:
        table_files(spark, root, feed.delete_table).write.mode("append").parquet(f"{files}-deletes")
    return base


def landed_table(plan: TablePlan, feed: Feed, base: str) -> KeyedTable | HistoryTable:
    """The table that a change feed lands in; its ``current`` gives the state or the history."""
    seq = feed.sequence_columns.get(plan.sequence or "", plan.sequence)
    if plan.scd_type == "SCD_TYPE_2":
        return HistoryTable(base, plan.keys, seq, feed.tiebreak)
    return KeyedTable(base, plan.keys, [seq, K.DELETE_FLAG, *feed.tiebreak], deleted=K.DELETE_FLAG)


def changed_files(spark: SparkSession, root: str, table: str, landed: str) -> list[str]:
    """Files of a table that were written again after they had landed; a file stream tells files by path alone."""
    if not path_exists(spark, landed):
        return []
    before = spark.read.parquet(landed).groupBy("path").agg(F.max("written").alias("landed"))
    now = table_files(spark, root, table).join(before, "path")
    return [row["path"] for row in now.where("written > landed").select("path").toLocalIterator()]


def _drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Runs a stream over everything that has arrived, then stops; raises what made it fail."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def land_catalog(spark: SparkSession, catalog: DataFrame, root: str, readers: dict[str, Reader],
                 dest: Destinations, strict: bool = True) -> DataFrame:
    """Lands every catalogued table that has data; returns the resolved plan.

    With ``strict`` an unknown ingestion type raises; otherwise it is only
    reported as 'rejected' in the plan.
    """
    plan = resolve_plan(catalog)
    for row in plan_rows(plan):
        if row.status == "rejected":
            if strict:
                raise ValueError(f"{row.table_id}: unknown ingestion type {row.mode!r}")
            continue
        if row.status != "landed" or row.table_id not in readers:
            continue
        land(spark, row, root, readers[row.table_id](root), dest)
    return plan.drop("dataset")
