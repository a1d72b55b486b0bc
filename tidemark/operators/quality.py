"""Checks over whole landed tables: conformance, audits and reconciliation.

Every check is an aggregation over all rows, never a sample, so a check's
cost grows with the table and it runs distributed like any other job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.maps import comparable

# Conformance statuses, in the order they are tested.
NOT_OBJECT, EMPTY_OBJECT, MISSING_REQUIRED, OK = "not_object", "empty_object", "missing_required", "ok"


def conform_status(rec: Column, required: Sequence[str]) -> Column:
    """Why a JSON record does not conform, or 'ok'.

    Not an object (JSON null included), an object with no keys, or a required
    field absent or JSON null.  Extra fields never reject a record.
    """
    missing = F.lit(False)
    for name in required:
        missing = missing | J.is_null(J.field(rec, name))
    return (F.when(~J.is_object(rec), F.lit(NOT_OBJECT))
            .when(F.size(J.as_entries(rec)) == 0, F.lit(EMPTY_OBJECT))
            .when(missing, F.lit(MISSING_REQUIRED))
            .otherwise(F.lit(OK)))


def write_quarantine(checked: DataFrame, path: str, status: str = "status") -> None:
    """Writes the rejected records with their reason to a quarantine table."""
    checked.where(F.col(status) != OK).write.mode("append").parquet(path)


def audit_table(df: DataFrame, table_name: str, keys: Sequence[str], cursor: str,
                cursor_ok: Column) -> DataFrame:
    """One row of whole-table counts: rows, NULL keys, duplicate keys, exact repeats, cursor health.

    ``duplicate_key_rows`` is rows with a full key minus distinct full keys;
    ``repeat_rows`` is rows minus distinct rows over all columns (maps compared
    by their entries, rows by a SHA-256 digest).  Each count is an aggregation that Spark combines
    map-side, so a hot key or a heavily repeated row costs no single task.
    """
    keys = list(keys)
    any_null_key = F.lit(False)
    for k in keys:
        any_null_key = any_null_key | F.col(k).isNull()
    cur = F.col(cursor)
    base = df.agg(
        F.count("*").alias("rows"),
        F.count_if(any_null_key).alias("null_key_rows"),
        F.count_if(cur.isNull()).alias("null_cursor_rows"),
        F.count_if(cur.isNotNull() & ~F.coalesce(cursor_ok, F.lit(False))).alias("bad_cursor_rows"))
    dup = (df.where(~any_null_key).groupBy(*keys).count()
           .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_key_rows")))
    # Rows are compared by a SHA-256 digest of their canonical JSON, so the
    # shuffle moves 64 characters per row instead of whole rows.
    cols = [comparable(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    digest = F.sha2(F.to_json(F.struct(*cols), times), 256).alias("_row")
    rep = (df.select(digest).groupBy("_row").count()
           .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("repeat_rows")))
    name = F.lit(table_name).alias("table_name")
    return (base.select(name, "*").join(dup.select(name, "*"), "table_name")
            .join(rep.select(name, "*"), "table_name")
            .select("table_name", "rows", "null_key_rows", "duplicate_key_rows", "repeat_rows",
                    "null_cursor_rows", "bad_cursor_rows"))


def reconcile(written: DataFrame, landed: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Written rows that did not land, matching mapped columns NULL-safely.

    ``mapping`` maps a written column to the landed column (a dotted path for
    nested fields) that must hold the same value.
    """
    right = landed.select(*[F.col(dst).alias(f"_l{i}") for i, dst in enumerate(mapping.values())])
    cond = [F.col(src).eqNullSafe(F.col(f"_l{i}")) for i, src in enumerate(mapping)]
    return written.join(right, cond, "left_anti")
