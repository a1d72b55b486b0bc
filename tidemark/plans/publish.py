"""Landing a job's result as a table below the session's work root.

Each call writes a new folder (never over an earlier one), unless it is given
the destination to go on with, and returns the landed table, so what a query
returns is what was written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_folder
from tidemark.streaming.state import KeyedTable


def write_table(spark: SparkSession, df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
    """Writes ``df`` as the table ``name`` in a fresh folder and returns the landed table."""
    path = fresh_folder(spark, f"tables/{name}")
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def write_keyed(spark: SparkSession, changes: DataFrame, name: str, keys: Sequence[str],
                order: Sequence[str], deleted: str | None = None, destination: str | None = None) -> DataFrame:
    """Merges ``changes`` into a keyed table (tombstones stored when ``deleted`` is given).

    The table lies in ``destination``, which keeps what earlier calls merged,
    or in a fresh folder.  Returns the current rows, tombstones left out.
    """
    table = KeyedTable(destination or fresh_folder(spark, f"tables/{name}"), keys, order, deleted=deleted)
    table.merge(changes, uuid.uuid4().hex)
    return table.current(spark)


def append_with_report(rows: DataFrame, name: str, counts: dict, destination: str | None = None) -> DataFrame:
    """Appends the rows of a stream that are flagged ``_keep`` to the table ``name``, and a load report beside it.

    The stream's offsets lie in the table's folder, so a later call with the
    same ``destination`` appends only what has arrived since.  ``counts`` maps
    report column names to aggregate expressions over all ``rows``, observed
    while the append runs (no second pass).  Columns whose names start with an
    underscore are flags and are not landed.
    """
    spark = rows.sparkSession
    path = destination or fresh_folder(spark, f"tables/{name}")
    observed = rows.observe("load", *[expr.alias(col) for col, expr in counts.items()])
    landed = observed.where(F.col("_keep")).drop(*(c for c in rows.columns if c.startswith("_")))
    query = (landed.writeStream.format("parquet").option("path", f"{path}/data")
             .option("checkpointLocation", f"{path}/_offsets").trigger(availableNow=True).start())
    query.awaitTermination()
    loads = [p.observedMetrics["load"] for p in query.recentProgress if "load" in p.observedMetrics]
    if loads:
        (spark.createDataFrame([tuple(int(load[c] or 0) for c in counts) for load in loads], ", ".join(f"{c} bigint" for c in counts))
         .withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{path}/_loads"))
    return spark.read.parquet(f"{path}/data")
