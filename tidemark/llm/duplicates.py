"""Near-duplicate documents by DartMinHash signatures and banded joining.

A text is a weighted set: its five-word shingles, each weighing as often as it
occurs.  Darts are thrown at the plane of weight and time, at places that
depend only on a hash of the shingle; those that hit the region of a shingle,
up to its weight, count.  Every dart belongs to one coordinate of the
signature, and the earliest dart of each coordinate stays.  Two texts agree in
a coordinate with a probability equal to their weighted Jaccard similarity,
and a signature takes time in proportion to the text alone.

Texts that agree in a whole band of coordinates are compared exactly.  Within
a band's bucket each text is compared with one leader, and with a second one if
that leaves it in another group.  Texts that are in different groups after that
are compared if their rarest shingles allow for
enough similarity, so that no link is lost and no bucket is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import hashed_words, mix, shingles, text_slices
from tidemark.llm.store import stored
from tidemark.tables import read_table

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Bytes of text handled at a time; the memory of a task grows with it.
SLICE_BYTES = 256 << 10
#: At similarity 0.8 a pair misses all bands once in 30,000 times; at 0.5 it meets in one 7 times in 10.
BANDS, ROWS = 20, 4
#: Most texts whose ids are sent to every executor to pick candidates while reading; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000
#: Number of darts by probability, for a region of area 1; more than 12 come once in ten billion times.
_POISSON = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1.0, k + 1)) for k in range(13)])


def weighted_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per shingle and occurrence, and its text: the second occurrence of a shingle differs from the first."""
    hashes, text = shingles(*hashed_words(column), SHINGLE_WORDS)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    if len(hashes):
        heads = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])
        occurrence = np.arange(len(hashes)) - np.repeat(heads, np.diff(np.r_[heads, len(hashes)]))
        hashes = mix(hashes + mix(occurrence.astype(np.uint64)))
    return hashes, text


def dart_signatures(units: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The hash of the earliest dart in each of ``size`` coordinates, for every text that has units of weight.

    Time is thrown in steps of length 1, 1, 2, 4, ...; a unit of weight is hit
    by one dart on average per unit of time.  Only texts that still have a
    coordinate without a dart go on to the next step.
    """
    signature = np.zeros(texts * size, np.uint64)
    missing = np.bincount(text, minlength=texts) > 0
    moment = 0
    while missing.any():
        active = missing[text]
        units, text = units[active], text[active]
        moments = np.arange(moment, max(1, 2 * moment), dtype=np.uint64)
        throw = mix(units[:, None] ^ mix(moments)).ravel()
        number = np.searchsorted(_POISSON, (throw >> np.uint64(11)).astype(float) / 2**53, "right")
        ends = np.cumsum(number)
        dart = mix(np.repeat(throw, number) + (np.arange(ends[-1]) - np.repeat(ends - number, number)).astype(np.uint64))
        place = np.repeat(np.repeat(text, len(moments)), number) * size + (dart % np.uint64(size)).astype(np.int64)
        # Within a step a dart's hash is also its time, so the smallest one is the earliest.
        open_ = signature[place] == 0
        place, dart = place[open_], dart[open_]
        earliest = np.full(texts * size, np.iinfo(np.uint64).max)
        np.minimum.at(earliest, place, dart)
        signature[place] = earliest[place]
        missing &= (signature.reshape(texts, size) == 0).any(1)
        moment = max(1, 2 * moment)
    return signature.reshape(texts, size)


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id``, two hashes of the shingles (``content``), a hash per band and the total weight; null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                n = part.num_rows
                units, text = weighted_shingles(part.column("text"))
                rows = dart_signatures(units, text, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
                bands = np.zeros((n, BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + rows[:, :, k])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                known = np.bincount(text, minlength=n) > 0
                content = np.zeros((2, n), np.uint64)
                heads = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, int)
                for k in range(2 if len(text) else 0):
                    content[k, text[heads]] = np.add.reduceat(mix(units + np.uint64(k)), heads)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c.view(np.int64), mask=~known) for c in content),
                     pa.array([b if k else None for b, k in zip(bands.view(np.int64), known, strict=True)], pa.list_(pa.int64())),
                     pa.array(np.bincount(text, minlength=n))],
                    ["doc_id", "content", "content2", "bands", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, content long, content2 long, bands array<long>, weight long")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the hashes of its weighted shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                units, text = weighted_shingles(part.column("text"))
                edges = np.r_[0, np.cumsum(np.bincount(text, minlength=part.num_rows))]
                sets = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(units.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles array<long>")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose weighted Jaccard similarity is high enough."""
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(shared >= SIMILARITY * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def through_smallest(links: DataFrame) -> DataFrame:
    """The same groups with fewer links: each id keeps its smallest neighbour, which its other smaller ones join."""
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    least = links.groupBy("b").agg(F.min("a").alias("root"))
    others = links.join(least, "b").where("a != root").select("root", F.col("a").alias("b"))
    return least.select("root", "b").union(others).distinct().toDF("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id (``root``) it is connected to, for every id with a link.

    In every round each id passes its smallest neighbour on to all neighbours,
    and links to larger ones go, until only links to the smallest id are left.
    """
    # Stored first, as the links are read more than once and can be costly to find.
    links, before = stored(through_smallest(stored(links.where("a != b"), "links")), "components"), None
    while True:
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
        passed = both.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(passed.where("a != b").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("root"))
        before = state


def candidates(texts: DataFrame) -> DataFrame:
    """Members of all buckets with more than one text: ``bucket``, ``doc_id``, ``weight`` and the bucket's ``leader``."""
    members = texts.select("doc_id", "weight", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    return members.join(shared.where("leader != last").drop("last"), "bucket")


def second_leaders(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of another text of each bucket, picked by a hash, and those texts in it that are not in its group yet."""
    placed = members.join(groups, "doc_id", "left").select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    chosen = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                          F.min_by(F.struct("doc_id", "root"), F.xxhash64("doc_id", "bucket")).alias("leader"))
    met = placed.join(chosen.where("low != high"), "bucket").where(F.col("root") != F.col("leader.root"))
    return met.select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()


def apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of all buckets that hold more than one group: ``doc_id``, ``root`` and ``weight``."""
    placed = members.join(groups, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("bucket")
    return placed.join(mixed, "bucket", "left_semi").select("doc_id", "root", "weight").distinct()


def by_rare_shingles(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of texts (a, b) of different groups that can be similar, found by their rarest shingles.

    Similar texts share so many shingles that the rarest one they share is
    among the rarest fifth of either text, and that enough shingles follow it
    in both.  So no similar pair is lost, while texts that only have a common
    passage in them do not meet.
    """
    units = texts.join(sets, "doc_id").select("doc_id", "root", "weight", F.explode("shingles").alias("shingle"))
    seen = units.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    shared = units.join(seen, "shingle").groupBy("doc_id", "root", "weight").agg(
        F.array_sort(F.collect_list(F.struct("seen", "shingle"))).alias("shared"))
    # Shingles of a single text come first in the order; they take up places without being compared.
    placed = shared.select("doc_id", "root", "weight", F.posexplode("shared").alias("at", "x"), F.size("shared").alias("n")).select(
        "x.shingle", "doc_id", "root", "weight", (F.col("n") - F.col("at")).alias("follow"))
    placed = placed.where(F.col("follow") >= F.ceil(F.col("weight") * SIMILARITY - 1e-9))
    sides = [placed.toDF("shingle", *(f"{name}_{c}" for name in ("doc", "root", "weight", "follow"))) for c in "ab"]
    enough = (F.col("weight_a") + F.col("weight_b")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9
    met = sides[0].join(sides[1], "shingle").where(
        (F.col("root_a") < F.col("root_b")) & (F.least("follow_a", "follow_b") >= enough))
    return met.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document; near-duplicates share the smallest ``doc_id`` among them.

    Documents are near-duplicates if their five-word shingles, with their
    frequencies, have a Jaccard similarity of 0.8 or more, or if a chain of
    such pairs connects them.  Case and punctuation do not count.  Texts of
    fewer than five words are compared as a whole.  Null texts and texts
    without words are alone in their class.  Rows that share a ``doc_id`` count
    as one document; each gets a row in the result.
    """
    signed = stored(sign(docs), "signatures")
    content = ["content", "content2"]
    texts = (signed.where("content is not null").groupBy(*content)
             .agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"), F.any_value("weight").alias("weight")))
    texts = stored(texts, "texts")
    members = stored(candidates(texts.withColumnRenamed("first", "doc_id")), "buckets")
    ids = members.select("doc_id").distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = stored(shingle_sets(docs.join(ids, "doc_id", "left_semi")), "shingles")
    led = members.where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    # Whole groups first: only texts of different groups have to be compared by their rare shingles.
    groups = components(similar(led, sets))
    links = groups.select(F.col("root").alias("a"), F.col("doc_id").alias("b"))
    groups = components(links.union(similar(second_leaders(members, groups), sets)))
    bridges = similar(by_rare_shingles(apart(members, groups), sets), sets)
    groups = components(groups.select(F.col("root").alias("a"), F.col("doc_id").alias("b")).union(bridges))
    known = texts.select(*content, "first").join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
    known = known.select(*content, F.coalesce("root", "first").alias("class_id"))
    return signed.join(known, content, "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
