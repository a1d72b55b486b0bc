"""Read cursors: the next offset of each incremental table, and time slices of a range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_watermark(df: DataFrame, cursor: str, lookback_seconds: int = 0,
                   by: Sequence[str] = (), previous: Column | None = None) -> DataFrame:
    """The greatest cursor (per ``by`` group) and the next cursor, the maximum less a look-back.

    NULL cursors are ignored.  With ``previous`` the next cursor stays at the
    previous one when a batch brings no cursor at all.
    """
    grouped = df.groupBy(*by) if by else df
    top = grouped.agg(F.max(cursor).alias("max_cursor"))
    nxt = F.col("max_cursor") - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS")
    if previous is not None:
        nxt = F.coalesce(nxt, previous)
    return top.withColumn("next_cursor", nxt)
