"""Projections and filters over landed records.

These replace per-record Python transforms with Column expressions over whole
tables: stamping context, lifting nested fields, splitting known and custom
properties, association id lists, child rows, tombstones, cursor and
attribute filters, and zipping parallel arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import coerce as C
from tidemark.functions import json as J


def stamp_context(df: DataFrame, read_time: Column | None = None, **values) -> DataFrame:
    """Adds parent identifiers as constant columns and the read time in epoch ms."""
    out = df.withColumns({k: F.lit(v) for k, v in values.items()})
    if read_time is not None:
        out = out.withColumn("generated_timestamp", F.unix_millis(read_time))
    return out


def flatten_paths(df: DataFrame, rec: str, paths: dict[str, tuple[str, ...]],
                  convert=C.text_value) -> DataFrame:
    """Lifts nested fields of a VARIANT record to columns, NULL where a level is missing."""
    return df.withColumns({name: convert(J.field(F.col(rec), *keys)) for name, keys in paths.items()})


def split_properties(props: Column, known: Iterable[str]) -> tuple[dict[str, Column], Column]:
    """Known keys of a string map as columns; every other key into a custom map."""
    known = list(known)
    lifted = {k: F.try_element_at(props, F.lit(k)) for k in known}
    custom = F.map_filter(props, lambda k, _v: ~k.isin(known))
    return lifted, custom


def association_ids(assoc: Column, name: str) -> Column:
    """Ids of one associated type from association JSON, as text in given order.

    The type maps to either ``{"results": [{"id": ...}, ...]}`` or a plain id
    list.  An absent type, NULL or unparseable JSON gives an empty list; an
    entry without id gives ''.
    """
    entry = J.field(assoc, name)
    k = J.kind(entry)
    listed = (F.when(k == "object", J.as_elements(J.field(entry, "results")))
              .when(k == "array", J.as_elements(entry)))

    def one(e: Column) -> Column:
        inner = F.when(J.is_object(e), J.field(e, "id")).otherwise(e)
        return F.coalesce(C.text_value(inner), F.lit(""))

    return F.coalesce(F.transform(listed, one), F.array().cast("array<string>"))


def explode_children(df: DataFrame, children: str, predicate: Column, inherit: dict[str, str],
                     child_fields: Sequence[str], parent_fields: dict[str, str]) -> DataFrame:
    """One row per child that satisfies ``predicate`` (written over ``_child``).

    ``inherit`` maps a child field to the parent column it falls back to when
    the child's value is NULL.  ``parent_fields`` maps output names to parent
    columns carried along.
    """
    rows = df.select(*[F.col(src).alias(dst) for dst, src in parent_fields.items()],
                     *[F.col(src).alias(f"_parent_{dst}") for dst, src in inherit.items()],
                     F.explode(children).alias("_child"))
    rows = rows.where(predicate)
    out = [F.col(n) for n in parent_fields]
    for name in child_fields:
        value = F.col(f"_child.{name}")
        if name in inherit:
            value = F.coalesce(value, F.col(f"_parent_{name}"))
        out.append(value.alias(name))
    return rows.select(*out)


def attach_to_parents(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Children whose parent key is known; others are dropped (a semi-join)."""
    return children.join(parents, key, "left_semi")


def archive_to_tombstones(archived: DataFrame, keys: Sequence[str], archived_at: Column,
                          since: Column) -> DataFrame:
    """Archived records after ``since`` as delete markers, one per key and time."""
    marks = archived.select(*keys, archived_at.alias("sequence")).where(F.col("sequence") > since)
    return marks.distinct().withColumn("is_delete", F.lit(True))


def cursor_filter(df: DataFrame, cursor: str, since: Column, start: Column | None = None,
                  keep_null: bool = False) -> DataFrame:
    """Rows at or after the cursor (or the start date when no cursor is stored)."""
    bound = since if start is None else F.coalesce(since, start)
    keep = F.col(cursor) >= bound
    if keep_null:
        keep = keep | F.col(cursor).isNull()
    return df.where(keep)


def attribute_filter(df: DataFrame, state: str | None = None, state_col: str = "state",
                     dimensions: dict[str, str] | None = None, dims_col: str = "dimensions") -> DataFrame:
    """Rows in a state, and/or whose dimension map holds every given name and value."""
    cond = F.lit(True)
    if state is not None and state != "all":
        cond = cond & (F.col(state_col) == state)
    for name, value in (dimensions or {}).items():
        cond = cond & F.coalesce(F.try_element_at(F.col(dims_col), F.lit(name)) == value, F.lit(False))
    return df.where(cond)


def drop_malformed(df: DataFrame, rec: str, required: Sequence[str]) -> DataFrame:
    """Skips non-objects and records with a missing or empty identifier."""
    cond = J.is_object(F.col(rec))
    for name in required:
        text = C.text_value(J.field(F.col(rec), name))
        cond = cond & text.isNotNull() & (text != "")
    return df.where(cond)


def unzip_series(df: DataFrame, times: str, values: str, time_name: str = "ts",
                 value_name: str = "value") -> DataFrame:
    """Parallel arrays to one row per position, up to the shorter array; NULL values kept."""
    n = F.least(F.size(times), F.size(values))
    zipped = F.arrays_zip(F.slice(times, 1, n).alias(time_name), F.slice(values, 1, n).alias(value_name))
    keep = [c for c in df.columns if c not in (times, values)]
    return df.select(*keep, F.explode(zipped).alias("_p")).select(*keep, f"_p.{time_name}", f"_p.{value_name}")
