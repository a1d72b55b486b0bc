"""Tables kept by micro-batches as a log of changes, in plain Parquet.

A batch appends its changes to a folder of its own and never touches another
one.  Current state and history are derived from the log when they are read,
by the jobs in ``tidemark.operators.changes``, so Spark spreads the work over
keys and time and nothing stored is ever rewritten.

Only folders that Spark has marked as finished are read.  A batch that is
replayed after it finished is skipped; one that was stopped half-way is
written again, and its doubled rows are one change to every reader.
Tombstones stay in the log, so an older, late upsert can't revive a deleted key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as K
from tidemark.tables import finished_folders, folder_bytes, path_exists

QUERY_ID = "sql.streaming.queryId"
# Most changes, and most stored bytes of them, that one task sorts when a table is read.
TASK_ROWS, TASK_BYTES = 250_000, 32 << 20


class ChangeLog:
    """Batches of changes below one folder."""

    def __init__(self, path: str):
        self.path = f"{path.rstrip('/')}/changes"

    def append(self, rows: DataFrame, batch: int | str) -> None:
        """Stores a batch once.  Batches of a stream are told from those of other streams into the same table."""
        stream = rows.sparkSession.sparkContext.getLocalProperty(QUERY_ID)
        folder = f"{self.path}/{stream}-{batch}" if stream else f"{self.path}/{batch}"
        if not path_exists(rows.sparkSession, f"{folder}/_SUCCESS"):
            rows.write.mode("append").parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All finished batches, or None if there is none."""
        folders = finished_folders(spark, self.path)
        return spark.read.parquet(*folders) if folders else None

    def read_by(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame | None:
        """All finished batches with the changes of a key together, in more parts the longer the log is.

        Spark sizes the parts of a shuffle by their compressed bytes.  Changes that compress well, such
        as metric points, would fill a task's memory long before that.
        """
        changes = self.read(spark)
        if changes is None:
            return None
        parts = max(changes.count() // TASK_ROWS, folder_bytes(spark, self.path) // TASK_BYTES)
        return changes.repartition(parts, *keys) if parts > 1 else changes


class KeyedTable:
    """A current-state table keyed by ``keys`` where the greatest ``order`` tuple wins.

    ``order`` lists column names compared left to right.  ``deleted`` names a
    boolean column marking tombstones.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str], deleted: str | None = None):
        self.log = ChangeLog(path)
        self.path, self.keys, self.order, self.deleted = path, list(keys), list(order), deleted

    def merge(self, rows: DataFrame, batch: int | str) -> None:
        """Adds a batch, reduced to one winner per key."""
        self.log.append(K.latest_per_key(rows, self.keys, self.order), batch)

    def winners(self, spark: SparkSession, keys: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
        """The greatest change for each value of ``keys``, which may be fewer than the table's own; tombstones included."""
        changes = self.log.read_by(spark, keys)
        if changes is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return K.latest_per_key(changes, keys, self.order, payload)

    def current(self, spark: SparkSession) -> DataFrame:
        """The winner of every key, without those that are deleted."""
        state = self.winners(spark, self.keys)
        return state.where(~F.col(self.deleted)).drop(self.deleted) if self.deleted else state

    def batch_writer(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that merges each micro-batch."""
        return lambda rows, batch: self.merge(rows, batch)


class HistoryTable:
    """An SCD type 2 table; deletes are flagged in ``_is_delete`` and close the version before them."""

    def __init__(self, path: str, keys: Sequence[str], seq: str, tiebreak: Sequence[str]):
        self.log = ChangeLog(path)
        self.path, self.keys, self.seq, self.tiebreak = path, list(keys), seq, list(tiebreak)

    def merge(self, rows: DataFrame, batch: int | str) -> None:
        self.log.append(rows, batch)

    def current(self, spark: SparkSession) -> DataFrame:
        """All versions with their validity, as a full read of the feed would give them."""
        changes = self.log.read(spark)
        if changes is None:
            raise FileNotFoundError(f"no table at {self.path}")
        deleted = F.col(K.DELETE_FLAG)
        return K.history(changes.where(~deleted).drop(K.DELETE_FLAG), self.keys, self.seq, self.tiebreak,
                         deletes=changes.where(deleted).select(*self.keys, self.seq), delete_seq=self.seq)

    def batch_writer(self) -> Callable[[DataFrame, int], None]:
        return lambda rows, batch: self.merge(rows, batch)
