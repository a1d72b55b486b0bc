"""Benchmark decontamination: which documents hold passages of benchmark items.

An item is a set of word windows, and a window occurs in a document if all its
words stand there in a row.  As every word of the window must be there, it is
enough to look for its rarest one: documents are joined on that word alone,
the offset of the word in the window gives the only place where the window can
start, places that leave no room for it are dropped, and the rest is compared
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import read_table

WINDOW_WORDS = 10
#: Most bytes of benchmark words that are sent to every executor; a larger benchmark is joined by a shuffle.
BROADCAST_BYTES = 64 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """The distinct windows of all items: ``window``, an array of words in ASCII lower case, and its ``item_ids`` as texts."""
    words = items.select("item_id", words_of(F.translate("text", UPPER, LOWER)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))


def document_words(docs: DataFrame) -> DataFrame:
    """Every word of every text with its place; lower-cased in full, which never parts words equal in ASCII lower case."""
    return docs.select("row", F.posexplode(words_of(F.col("text"))).alias("at", "word")).withColumn("word", F.lower("word"))


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where a window may stand: ``row`` and ``places``, an array of (start, window, item_ids)."""
    size = windows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    # One row per window at most is joined to the documents, so the measured size bounds both joins.
    send = F.broadcast if size <= BROADCAST_BYTES else lambda rows: rows
    placed = windows.select("window", "item_ids", F.posexplode("window").alias("offset", "word")).withColumn("word", F.lower("word"))
    counts = (document_words(docs).join(send(placed.select("word").distinct()), "word")
              .groupBy("word").agg(F.count("*").alias("seen")))
    # A word that no document has rules its window out.
    rarest = (placed.join(counts, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word", "offset", "item_ids")).alias("x")))
    probes = rarest.where("x.seen > 0").select("x.word", "x.offset", "x.item_ids", "window")
    place = F.struct((F.col("at") - F.col("offset")).alias("start"), "window", "item_ids")
    return (document_words(docs).join(send(probes), "word").where(F.col("at") >= F.col("offset"))
            .groupBy("row").agg(F.collect_set(place).alias("places")))


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the words that lie inside a window of a benchmark item, and the items concerned.

    Returns all columns of ``docs`` with ``n_words``, ``hits`` (the places of
    the words hit, from 0) and ``item_ids`` (as sorted texts).  A window is
    ``size`` words of an item in a row; an item with fewer is one window, and
    one without words has none.  Null texts have no words.  Repeated documents
    are all marked; repeated items count once.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    windows = item_windows(items, size)
    found = find_windows(docs.select(row.alias("row"), F.col(text).alias("text")), windows)
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row.alias("row")).join(found, "row", "left")
    words = F.when(F.col("places").isNull(), words_of(F.col("doc")[text])).otherwise(
        words_of(F.translate(F.col("doc")[text], UPPER, LOWER)))
    texts = whole.select("doc", "places", words.alias("words"))
    real = F.filter("places", lambda p: (p["start"] + F.size(p["window"]) <= F.size("words"))
                    & (F.slice("words", p["start"] + 1, F.size(p["window"])) == p["window"]))
    marked = texts.select("doc", F.size("words").cast("long").alias("n_words"), F.coalesce(real, F.array()).alias("places"))
    hits = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + F.size(p["window"]) - 1)))
    added = {"n_words": F.col("n_words"), "hits": F.array_sort(F.array_distinct(hits)),
             "item_ids": F.array_sort(F.array_distinct(F.flatten("places.item_ids")))}
    return marked.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in added),
                         *(column.alias(c) for c, column in added.items()))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document the number of words that a benchmark item has too, in ten words in a row, and of such items.

    ``items_sha256`` digests the item ids, sorted as texts and joined by commas.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
