"""Removal of repeated passages across documents, by overlapping windows of three lines or sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.tables import read_table

LINES = 3
# Characters from which one or two lines are a passage as well.
LONG = 300
# Before each newline, and after sentences inside a line. What is before a break decides it, so a sentence
# is cut alike in every line; with 24 characters needed, abbreviations and interjections stay with their neighbours.
BREAK = (r"""(?=\n)|(?= )(?<=[.!?"”»)])(?<=[^.!?\n]{24}[.!?]["”»)]?)"""
         r"""|(?<=[。！？])(?<=[^。！？\n]{12}.)""")


def line_windows(docs: DataFrame, text: Column) -> DataFrame:
    """Every passage that is compared: ``place`` (with its first line number), ``last`` line and ``digest``.

    These are all windows of three consecutive lines, and those of one or two
    with ``LONG`` characters.  A line of several sentences counts as several
    lines.  Blank lines are skipped, so a window may span more than three line
    numbers; lines are compared without surrounding white space.
    """
    lines = F.transform(F.split(text, BREAK), lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(" \n")).alias("line")))
    hashed = F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["line"]).alias("a"), F.hash(x["line"]).alias("b"), F.char_length(x["line"]).alias("size")))
    # Near the end of a text the later parts are null.
    starts = docs.select("key", "row", hashed.alias("lines")).select(
        "key", "row", F.explode(F.arrays_zip(*(F.slice("lines", F.lit(k + 1), F.size("lines")).alias(str(k)) for k in range(LINES)))).alias("w"))
    part = [F.col("w")[str(k)] for k in range(LINES)]
    windows = []
    for n in range(1, LINES + 1):
        whole = part[n - 1].isNotNull() if n == LINES else sum((p["size"] for p in part[1:n]), part[0]["size"]) >= LONG
        windows.append(F.when(whole, F.struct(
            part[n - 1]["at"].alias("last"), F.xxhash64(*(p["a"] for p in part[:n])).alias("digest"),
            F.hash(*(p["b"] for p in part[:n])).alias("digest2"))))
    return starts.select(F.struct("key", "row", part[0]["at"].alias("first")).alias("place"), F.inline(F.array_compact(F.array(*windows))))


def repeated_passages(windows: DataFrame) -> DataFrame:
    """Per text the merged stretches of lines (``first``, ``last``) that windows seen in an earlier place cover."""
    digest = ["digest", "digest2"]
    origins = windows.groupBy(*digest).agg(F.min("place").alias("origin"), F.max("place").alias("latest"))
    again = (windows.join(origins.where(F.col("origin") != F.col("latest")), digest)
             .where(F.col("place") != F.col("origin")).groupBy("place.row", "place.first").agg(F.max("last").alias("last")))
    ahead = Window.partitionBy("row").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("first") > F.max("last").over(ahead), F.lit(True)).cast("int")
    islands = again.withColumn("apart", apart).withColumn(
        "island", F.sum("apart").over(Window.partitionBy("row").orderBy("first").rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("row", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("passages"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every passage of three lines or sentences, or of ``LONG`` characters, that already stood in an earlier place.

    Places are ordered by ``key``, then by line number.  All lines that a
    later occurrence covers go, blank lines between them included; the first
    occurrence stays.  Where a passage is taken out of a line, the rest of it
    goes on in a new line.  Returns all columns of ``docs`` with the shortened
    text, and ``lines_removed``, which counts sentences of one line singly.

    Shorter texts, empty texts and nulls are unchanged.
    Rows that agree in key and text count as one place and are treated alike.
    """
    # Only the two columns and a hash take part in the search, so other columns may have any name.
    row = F.xxhash64(F.col(key), F.col(text))
    found = repeated_passages(line_windows(docs.select(F.col(key).alias("key"), row.alias("row"), F.col(text).alias("text")), F.col("text")))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row.alias("row")).join(found, "row", "left")
    cut = whole.select("doc", "passages", F.when(F.col("passages").isNotNull(), F.split(F.col("doc")[text], BREAK)).alias("lines"))
    # The stretches between passages, from the line after one to the line before the next.
    starts = F.concat(F.array(F.lit(0)), F.transform("passages", lambda p: p["last"] + 1))
    ends = F.concat(F.col("passages")["first"], F.array(F.size("lines")))
    stretches = F.filter(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda r: r["b"] > r["a"])
    joined = F.transform(stretches, lambda r: F.struct(r["a"].alias("a"), F.array_join(F.slice("lines", r["a"] + 1, r["b"] - r["a"]), "").alias("text")))
    kept = F.transform(joined, lambda r: F.when(r["a"] > 0, F.regexp_replace(r["text"], r"\A(\n| +)", "")).otherwise(r["text"]))
    removed = F.aggregate("passages", F.lit(0), lambda n, p: n + p["last"] - p["first"] + 1)
    return cut.select(
        *(F.when(F.col("passages").isNull(), F.col("doc")[c]).otherwise(F.array_join(kept, "\n")).alias(c) if c == text
          else F.col("doc")[c].alias(c) for c in docs.columns if c != "lines_removed"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("lines_removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the passages removed that an earlier document holds."""
    return drop_repeated_lines(read_table(spark, root, "documents"))
