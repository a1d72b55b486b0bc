"""Applying change feeds, delete feeds and snapshots to keyed tables.

Merge rules (the usual slowly-changing-dimension definitions):

* Per key the change with the greatest sequence wins.  Changes with the same
  key and sequence collapse to one: a delete wins, then the tie-break columns
  decide.  Replays and arrival order therefore change nothing.
* A NULL sequence sorts lowest.
* An upsert after a delete revives the key; an older one does not, because
  deletes are kept as tombstones until the merge.
* In a history table each upsert opens a version that is valid from its
  sequence (inclusive) to the next change of the key (exclusive), NULL while
  open.  A late change splits the interval it falls in.

Scale notes.  "Latest per key" is a ``max_by`` aggregation, which Spark
combines map-side before the shuffle, so a hot key costs one small partial
row per map task rather than one huge sort.  The history's "next sequence of
the key" is computed per (key, time slice) and stitched across slices with a
small per-slice summary, so one key holding a large share of the rows is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE_FLAG = "_is_delete"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (NULLs lowest).

    ``order`` is compared left to right, so later entries only break ties.
    The output holds the keys and then the payload columns (by default all
    other columns).
    """
    keys = list(keys)
    payload = [c for c in (payload or df.columns) if c not in keys]
    # Final tie-break on the payload itself, so full ties resolve the same way every run.
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    named = {o for o in order if isinstance(o, str)}
    canonical = [c for c in payload if _orderable(types[c]) and c not in named]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(_cols([*order, *canonical]))])
    winner = F.max_by(F.struct(*_cols(payload)), ordering)
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def unify_changes(upserts: DataFrame, deletes: DataFrame | None, keys: Sequence[str],
                  seq: str, delete_seq: str | None = None) -> DataFrame:
    """Upserts and deletes as one change feed with a delete flag.

    Deletes need only their keys and sequence; their payload columns are NULL.
    """
    changes = upserts.withColumn(DELETE_FLAG, F.lit(False))
    if deletes is None:
        return changes
    marks = deletes.select(*keys, F.col(delete_seq or seq).alias(seq)).withColumn(DELETE_FLAG, F.lit(True))
    return changes.unionByName(marks, allowMissingColumns=True)


def current_state(upserts: DataFrame, keys: Sequence[str], seq: str,
                  tiebreak: Sequence[str | Column] = (), deletes: DataFrame | None = None,
                  delete_seq: str | None = None, keep_tombstones: bool = False) -> DataFrame:
    """SCD type 1: the winning change per key, deleted keys removed.

    With ``keep_tombstones`` the deleted keys stay as rows flagged in
    ``_is_delete``; a stored state needs them so a late, older upsert cannot
    revive a deleted key.
    """
    changes = unify_changes(upserts, deletes, keys, seq, delete_seq)
    order = [seq, DELETE_FLAG, *tiebreak]
    state = latest_per_key(changes, keys, order)
    if keep_tombstones:
        return state
    return state.where(~F.col(DELETE_FLAG)).drop(DELETE_FLAG)


def time_slice(ts: Column, unit: str = "hour") -> Column:
    """A slice of the sequence axis used to spread one key's history over tasks."""
    return F.date_trunc(unit, ts)


def with_next(df: DataFrame, keys: Sequence[str], order_col: str, out_col: str,
              split: Column | None = None) -> DataFrame:
    """Adds ``out_col`` = the next greater ``order_col`` of the same key (NULL for the last).

    ``order_col`` must be unique per key; a NULL value sorts first.  With
    ``split`` (a function of ``order_col`` that grows with it, such as a time
    slice) the rows of one key are processed per slice, and the first value
    of the following slice closes each slice's last row.
    """
    keys = list(keys)
    if split is None:
        w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first())
        return df.withColumn(out_col, F.lead(order_col).over(w))
    sliced = df.withColumn("_slice", split)
    inner = Window.partitionBy(*keys, "_slice").orderBy(F.col(order_col).asc_nulls_first())
    sliced = sliced.withColumn(out_col, F.lead(order_col).over(inner))
    heads = sliced.groupBy(*keys, "_slice").agg(F.min(order_col).alias("_first"))
    across = Window.partitionBy(*keys).orderBy(F.col("_slice").asc_nulls_first())
    # Renamed so the join of the frame with its own summary stays unambiguous.
    heads = heads.select(*[F.col(k).alias(f"_h{i}") for i, k in enumerate(keys)],
                         F.col("_slice").alias("_hslice"),
                         F.lead("_first").over(across).alias("_next_first"))
    on = [F.col(k).eqNullSafe(F.col(f"_h{i}")) for i, k in enumerate(keys)]
    on.append(F.col("_slice").eqNullSafe(F.col("_hslice")))
    joined = sliced.join(heads, on, "left")
    rest = [F.col(c) for c in sliced.columns if c not in (out_col, "_slice")]
    return joined.select(*rest, F.coalesce(F.col(out_col), F.col("_next_first")).alias(out_col))


def history(upserts: DataFrame, keys: Sequence[str], seq: str,
            tiebreak: Sequence[str | Column] = (), deletes: DataFrame | None = None,
            delete_seq: str | None = None, split_unit: str | None = "hour") -> DataFrame:
    """SCD type 2: one version per surviving upsert with its validity interval.

    Output columns: the keys, ``valid_from``, ``valid_to``, ``is_current`` and
    the payload of the version.  A delete closes the open version and opens
    none.  ``split_unit`` slices a key's timeline when the sequence is a
    timestamp, so a very hot key does not land in a single task.
    """
    keys = list(keys)
    changes = unify_changes(upserts, deletes, keys, seq, delete_seq)
    collapsed = latest_per_key(changes, [*keys, seq], [DELETE_FLAG, *tiebreak])
    is_time = isinstance(collapsed.schema[seq].dataType, (T.TimestampType, T.TimestampNTZType))
    split = time_slice(F.col(seq), split_unit) if split_unit and is_time else None
    linked = with_next(collapsed, keys, seq, "valid_to", split)
    versions = linked.where(~F.col(DELETE_FLAG)).drop(DELETE_FLAG)
    payload = [c for c in versions.columns if c not in (*keys, seq, "valid_to")]
    return versions.select(*keys, F.col(seq).alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *payload)


# ------------------------------------------------------------------ snapshots

def dedupe_listing(listings: DataFrame, version: str, keys: Sequence[str],
                   tracked: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per listing and key, failing on a key listed with different tracked values.

    Rows equal in the tracked columns count once; columns not tracked (read
    times and the like) never count as a change.  Adds ``_values``, a
    comparable digest of the tracked columns.
    """
    keys = list(keys)
    digest = F.sha2(F.to_json(F.struct(*_cols(tracked))), 256)
    rows = listings.select(version, *keys, *tracked, *keep).withColumn("_values", digest)
    agg = rows.groupBy(version, *keys).agg(
        F.max("_values").alias("_top"),
        F.min_by(F.struct(*_cols([*tracked, *keep, "_values"])), F.col("_values")).alias("_r"))
    checked = agg.withColumn(
        "_r", F.when(F.col("_top") == F.col("_r._values"), F.col("_r")).otherwise(
            F.raise_error(F.concat(F.lit("a listing holds one key with different values: "),
                                   F.to_json(F.struct(*_cols([version, *keys])))))))
    return checked.select(version, *keys, "_r.*")


def consistent_listings(listings: DataFrame, version: str, keys: Sequence[str],
                        tracked: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The listings that can be applied, and those refused whole because they hold a key with different tracked values.

    The second table has the ``version`` of each refused listing and one such
    key, as JSON; it is as small as the number of listings.
    """
    digest = F.sha2(F.to_json(F.struct(*_cols(tracked))), 256)
    values = listings.select(version, *keys, digest.alias("_values")).groupBy(version, *keys).agg(
        F.min("_values").alias("_low"), F.max("_values").alias("_high"))
    refused = values.where("_low != _high").groupBy(version).agg(F.min(F.to_json(F.struct(*_cols(keys)))).alias("contradiction"))
    return listings.join(F.broadcast(refused), version, "left_anti"), refused


def listing_order(listings: DataFrame, version: str) -> DataFrame:
    """Each listing version with the previous one (NULL for the first).

    One row per listing, so this is as small as the number of listings.
    """
    w = Window.orderBy(version)
    return (listings.select(version).distinct()
            .select(version, F.lag(version).over(w).alias("_prev")))


def snapshot_changes(listings: DataFrame, version: str, keys: Sequence[str],
                     tracked: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Inserts, updates and deletes between each listing and the one before it.

    The first listing is compared with an empty one.  Output: ``version`` of
    the later listing, the keys, ``change`` ('insert', 'update', 'delete') and,
    except for deletes, the tracked and kept columns of the later listing.
    """
    keys = list(keys)
    rows = dedupe_listing(listings, version, keys, tracked, keep)
    order = listing_order(rows, version)
    nxt = order.where(F.col("_prev").isNotNull()).select(F.col("_prev").alias(version), F.col(version).alias("_next"))
    cur = rows.join(order, version)
    # The same rows keyed by the listing that follows them, to meet that listing's rows.
    # Renamed so the join of the frame with itself stays unambiguous.
    before = rows.join(nxt, version).select(
        F.col("_next").alias("_bv"), *[F.col(k).alias(f"_bk{i}") for i, k in enumerate(keys)],
        F.col("_values").alias("_old_values"))
    cond = [F.col(version) == F.col("_bv")] + [F.col(k) == F.col(f"_bk{i}") for i, k in enumerate(keys)]
    paired = cur.join(before, cond, "full_outer")
    out_version = F.coalesce(F.col(version), F.col("_bv")).alias(version)
    out_keys = [F.coalesce(F.col(k), F.col(f"_bk{i}")).alias(k) for i, k in enumerate(keys)]
    change = (F.when(F.col("_old_values").isNull(), F.lit("insert"))
              .when(F.col("_values").isNull(), F.lit("delete"))
              .when(F.col("_values") != F.col("_old_values"), F.lit("update")))
    body = [F.col(c) for c in [*tracked, *keep]]
    return (paired.select(out_version, *out_keys, change.alias("change"), *body)
            .where(F.col("change").isNotNull()))


def snapshot_history(listings: DataFrame, version: str, keys: Sequence[str],
                     tracked: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """SCD type 2 across successive full listings.

    A version opens at the listing where a key appears or its tracked values
    change and closes (exclusive) at the first later listing where it is
    absent or changed.  A key that returns opens a new version.
    """
    keys = list(keys)
    events = snapshot_changes(listings, version, keys, tracked, keep)
    linked = with_next(events, keys, version, "valid_to")
    opened = linked.where(F.col("change") != "delete")
    return opened.select(*keys, *[F.col(c) for c in [*tracked, *keep]],
                         F.col(version).alias("valid_from"), "valid_to",
                         F.col("valid_to").isNull().alias("is_current"))


def snapshot_current(listings: DataFrame, version: str, keys: Sequence[str],
                     tracked: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """SCD type 1 after the last listing: exactly the keys present in it.

    ``since`` is the listing from which the key has had its final values
    without a break.
    """
    hist = snapshot_history(listings, version, keys, tracked, keep)
    return hist.where("is_current").drop("valid_to", "is_current").withColumnRenamed("valid_from", "since")
