"""Zone-independent date and time helpers.

``to_date`` and ``date_format`` follow the session time zone; these helpers
work from epoch micros so the result is the UTC calendar whatever the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_iso_text(ts: Column) -> Column:
    """An instant as 'YYYY-MM-DDTHH:MM:SSZ' in UTC."""
    second = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    text = F.format_string("%sT%02d:%02d:%02dZ", utc_date(ts).cast("string"), F.floor(second / 3600),
                           F.floor(second / 60) % 60, second % 60)
    return F.when(ts.isNotNull(), text)


def floor_to_period(ts: Column, period_seconds: int) -> Column:
    """Rounds an instant down to a multiple of the period since the epoch."""
    step = F.lit(int(period_seconds) * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from one instant to another, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_literal(text: str) -> Column:
    """An ISO instant literal, such as '2025-03-10T00:00:00Z'."""
    return F.lit(text).try_cast("timestamp")
