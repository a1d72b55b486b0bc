"""Prefix trie of conversations whose beginnings come from other conversations.

Each conversation is put together from a head, the first turns of a base
conversation, and its own later turns.  The texts are never copied together.
A run of turns has a fingerprint, the sum of each turn's number times a power
for its place, modulo a prime, and fingerprints of runs compose: a prefix that
crosses from head to suffix has that of the head plus that of the suffix,
moved by a power.  Prefixes with equal fingerprints are one node of the trie.
Every prefix refers to the stored turn it ends with, and the turns that a node
brings together must be the same, which is checked.

Nodes are never walked level by level.  The smallest conversation of a node
owns it.  What an owned node adds to those above it reaches them through the
other prefixes of its owner, as running sums along that conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.store import stored
from tidemark.tables import read_table

PRIME = 2**31 - 1
BASES = (1_220_703_125, 1_977_326_743, 630_360_016, 397_204_094)
NODE = ["depth", "mark_a", "mark_b"]
WORD = r"[^\x20\x09-\x0D]+"
IDS_IN_BLOCK = 256


def slices(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """The rows sorted by key and order and cut into slices of similar size, so that a long run of one key spans several."""
    return stored(rows.repartitionByRange(key, *order).withColumn("slice", F.spark_partition_id()), "slices")


def running(sliced: DataFrame, key: str, order: list[str], sums: dict[str, tuple[Callable, Column, bool]]) -> DataFrame:
    """Add running aggregates along each key's rows, whatever their number.

    ``sums`` gives per new column the function (``F.sum`` or ``F.max``), the
    value, and whether it covers the rows from the first to the current one
    (True) or from the current one to the last (False).
    """
    within = Window.partitionBy(key, "slice").orderBy(*order)
    frames = {True: (Window.unboundedPreceding, 0), False: (0, Window.unboundedFollowing)}
    local = sliced.withColumns({name: f(value).over(within.rowsBetween(*frames[first])) for name, (f, value, first) in sums.items()})
    # Slices are ranges, so only the first key of a slice can have begun before it: at most one row for each slice pair.
    crossing = sliced.groupBy("slice").agg(F.min(key).alias(key)).select(key).distinct()
    parts = sliced.join(F.broadcast(crossing), key, "left_semi").groupBy(key, "slice").agg(
        *(f(value).alias(name) for name, (f, value, _) in sums.items()))
    other = {True: (Window.unboundedPreceding, -1), False: (1, Window.unboundedFollowing)}
    by_slice = Window.partitionBy(key).orderBy("slice")
    parts = parts.select(key, "slice", *(f(name).over(by_slice.rowsBetween(*other[first])).alias(f"{name}_outside")
                                         for name, (f, _, first) in sums.items()))
    whole = {name: F.coalesce(F.col(name) + F.col(f"{name}_outside"), name) if f is F.sum else F.greatest(name, f"{name}_outside")
             for name, (f, _, _) in sums.items()}
    return local.join(F.broadcast(parts), [key, "slice"], "left").withColumns(whole).drop(*(f"{name}_outside" for name in sums))


def power(base: int, exponent: Column) -> Column:
    """base ** exponent modulo the prime, for exponents below 2 ** 31."""
    out = F.lit(1).cast("long")
    for bit in range(31):
        factor = F.when(exponent.bitwiseAND(1 << bit) != 0, F.lit(pow(base, 1 << bit, PRIME))).otherwise(F.lit(1))
        out = out * factor.cast("long") % PRIME
    return out


def packed(lanes: list[Column]) -> list[Column]:
    """Four numbers of 31 bits as two of 62."""
    return [F.shiftleft(lanes[k], 31) + lanes[k + 1] for k in (0, 2)]


def lanes_of(marks: list[Column]) -> list[Column]:
    return [x for mark in marks for x in (F.shiftright(mark, 31), mark.bitwiseAND(2**31 - 1))]


def placed_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in its conversation, its identity, its words, and the fingerprint of all turns up to it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    drawn = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    identity = packed([F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") % PRIME for k in range(4)])
    own = drawn.select("conv_id", "turn", "words", identity[0].alias("turn_a"), identity[1].alias("turn_b"))
    order = ["turn", "turn_a", "turn_b"]
    counted = running(slices(own, "conv_id", *order), "conv_id", order, {"place": (F.sum, F.lit(1).cast("long"), True)})
    numbers = lanes_of([F.col("turn_a"), F.col("turn_b")])
    sums = {f"sum_{k}": (F.sum, number * power(base, F.col("place")) % PRIME, True) for k, (number, base) in enumerate(zip(numbers, BASES, strict=True))}
    summed = running(stored(counted, "counted-turns"), "conv_id", ["place"], sums)
    marks = packed([F.col(name) % PRIME for name in sums])
    return stored(summed.select("conv_id", "place", "words", "turn_a", "turn_b", marks[0].alias("mark_a"), marks[1].alias("mark_b")), "placed-turns")


def rebuilt_prefixes(turns: DataFrame, base: Column, taken: Column, most_taken: int) -> tuple[DataFrame, DataFrame]:
    """All prefixes of the conversations that begin with the first ``taken`` turns of ``base`` instead of their own.

    ``taken`` is at most ``most_taken``.  The second table has one row per
    conversation with its number of turns, 0 included.
    """
    placed = placed_turns(turns)
    opening = F.array_sort(F.collect_list(F.when(F.col("place") <= most_taken, F.struct("place", "mark_a", "mark_b", "turn_a", "turn_b", "words"))))
    convs = placed.groupBy("conv_id").agg(F.count("*").alias("n"), opening.alias("opening"))
    bases = convs.select(F.col("conv_id").alias("base"), F.col("opening").alias("head"))
    plans = convs.withColumns({"base": base, "taken": taken.cast("int")}).join(bases, "base", "left")
    plans = plans.withColumn("head", F.coalesce(F.slice("head", 1, F.col("taken")), F.slice("opening", 1, 0)))
    zero = F.lit(0).cast("long")
    plans = stored(plans.select(
        "conv_id", "taken", "head", F.size("head").alias("led"), (F.size("head") + F.greatest(F.col("n") - F.col("taken"), F.lit(0))).alias("length"),
        *(F.coalesce(F.get(F.col("head")[m], F.size("head") - 1), zero).alias(f"head_{m}") for m in ("mark_a", "mark_b")),
        *(F.coalesce(F.get(F.col("opening")[m], F.col("taken") - 1), zero).alias(f"skipped_{m}") for m in ("mark_a", "mark_b"))), "conversation-plans")
    columns = ["conv_id", "length", "depth", "mark_a", "mark_b", "turn_a", "turn_b", "words"]
    led = plans.select("conv_id", "length", F.inline("head")).withColumnRenamed("place", "depth").select(columns)
    suffix = placed.join(plans.select("conv_id", "taken", "led", "length", "head_mark_a", "head_mark_b", "skipped_mark_a", "skipped_mark_b"), "conv_id")
    head, skipped, upto = (lanes_of([F.col(f"{kind}mark_a"), F.col(f"{kind}mark_b")]) for kind in ("head_", "skipped_", ""))
    marks = []
    for k, b in enumerate(BASES):
        # The suffix stands taken - led places earlier than in its own conversation.
        shift = F.element_at(F.array(*(F.lit(pow(b, -d, PRIME)).cast("long") for d in range(most_taken + 1))), F.col("taken") - F.col("led") + 1)
        marks.append((head[k] + F.pmod(upto[k] - skipped[k], F.lit(PRIME)) * shift) % PRIME)
    mark_a, mark_b = packed(marks)
    suffix = suffix.where("place > taken").select(
        "conv_id", "length", (F.col("place") - F.col("taken") + F.col("led")).alias("depth"), mark_a.alias("mark_a"), mark_b.alias("mark_b"),
        "turn_a", "turn_b", "words")
    return led.unionByName(suffix), plans.select("conv_id", "length")


def list_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 digest of the ids in ``conv_id``, ascending and joined by commas.

    Ids are joined in blocks first, and the blocks of a node run through the digest one by one.
    """
    block = F.floor(F.col("conv_id") / IDS_IN_BLOCK)
    blocks = ends.groupBy(*NODE, block.alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    names = [*NODE, "ends_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                if own == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names)

    schema = T.StructType([*(T.StructField(c, T.LongType()) for c in NODE), T.StructField("ends_sha256", T.StringType())])
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(run, schema)


def prefix_trie(turns: DataFrame, base: Column, taken: Column, most_taken: int) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns follow each other by ``turn``, null first, ties in an
    order that depends on their role and text alone; repeated rows are repeated
    turns.  Null role or text counts as empty, rows without ``conv_id`` are left
    out, and without conversations there are no nodes.  ``base`` and ``taken``
    are expressions of ``conv_id``: whose first turns a conversation begins
    with, and how many.

    A node has the smallest ``conv_id`` among its members, its ``depth``,
    ``parent_conv_id``, numbers of members, children and leaves below it,
    ``saved_tokens`` (words that members needn't repeat, at it and below), and
    the digest of the members that end there.
    """
    prefixes, lengths = rebuilt_prefixes(turns, base, taken, most_taken)
    prefixes = stored(prefixes, "prefixes")
    same = F.min("turn_a").eqNullSafe(F.max("turn_a")) & F.min("turn_b").eqNullSafe(F.max("turn_b"))
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("length").alias("longest"),
        F.when(same, F.min("words")).otherwise(F.raise_error(F.lit("different turns share a fingerprint")).cast("long")).alias("last_words"))
    owned = F.col("owner") == F.col("conv_id")
    known = prefixes.select(*NODE, "conv_id", "length").join(nodes, NODE).select(
        *NODE, "conv_id", "length", "owner", owned.cast("long").alias("owned"),
        F.when(owned, (F.col("n_convs") - 1) * F.col("last_words")).otherwise(0).alias("saved"),
        (owned & (F.col("depth") == F.col("length")) & (F.col("longest") == F.col("depth"))).cast("long").alias("leaf"))
    along = running(slices(known, "conv_id", "depth"), "conv_id", ["depth"], {
        "saved_below": (F.sum, F.col("saved"), False), "leaves_below": (F.sum, F.col("leaf"), False),
        "owned_below": (F.sum, F.col("owned"), False), "owned_above": (F.sum, F.col("owned"), True),
        "other_above": (F.max, F.when(F.col("owned") == 0, F.col("owner")), True)})
    # Owners never get smaller on the way down: a conversation owns all its nodes from some depth on, and the
    # greatest owner above the first of them is that of its parent.
    deeper = F.col("length") - F.col("depth")
    next_owned = (deeper > 0) & (F.col("owned_below") - F.col("owned") == deeper)
    parent = F.when(F.col("owned") == 1, F.when(F.col("owned_above") > 1, F.col("conv_id")).otherwise(F.col("other_above")))
    first = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).first()
    whole = stored(along.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.coalesce(F.max(parent), F.lit(first["conv_id"])).cast("long").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.sum(next_owned.cast("long")).alias("n_children"), F.sum("leaves_below").alias("n_leaves"),
        F.sum("saved_below").alias("saved_tokens")), "trie")
    zero = F.lit(0).cast("long")
    root = whole.where("depth = 1").agg(
        F.lit(first["conv_id"]).cast("long").alias("conv_id"), F.lit(first["n"]).cast("long").alias("n_convs"), F.count("*").alias("n_children"),
        F.greatest(F.coalesce(F.sum("n_leaves"), zero), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), zero).alias("saved_tokens"))
    root = root.where("n_convs > 0").withColumns({**dict.fromkeys(NODE, zero), "parent_conv_id": F.lit(None).cast("long")})
    ends = prefixes.where("depth = length").select(*NODE, "conv_id").unionByName(
        lengths.where("length = 0").select("conv_id", *(zero.alias(c) for c in NODE)))
    return whole.unionByName(root).join(list_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def shared_openings(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, each opened by up to three turns of the first of its twenty."""
    conv = F.col("conv_id")
    return prefix_trie(read_table(spark, root, "conversations"), conv - conv % 20, F.crc32(conv.cast("string")) % 4, 3)
