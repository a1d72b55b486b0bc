"""Preparation of a text corpus for training, as stages that each read what the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, duplicates, lines, quality
from tidemark.llm.store import stored, vocabulary_file
from tidemark.tables import read_table


def apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside a struct of the other columns, which may then have any name."""
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("doc"), *(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text"))).alias("given"))


def together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows taken apart."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("given")[c].alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels, does not reject."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return together(quality.score_quality(apart(docs), model).where("score >= 0.3"), docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing else in them go."""
    # Stored first: a filter on computed columns would have Spark compute them again inside the filter.
    cut = stored(lines.drop_repeated_lines(apart(docs)), "shortened")
    gone = (F.col("lines_removed") > 0) & (F.trim("text") == "")
    kept = together(cut.where(~F.coalesce(gone, F.lit(False))), docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near-duplicates, that with the smallest id."""
    # Ids may repeat or be missing, so rows have keys of their own, stored for every later read to see the same ones.
    keyed = stored(apart(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed")
    classes = duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = keyed.select("row_key", "doc_id").join(classes, "row_key").groupBy("class_id").agg(F.min_by("row_key", order).alias("row_key"))
    return together(keyed.join(kept, "row_key", "left_semi"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words in a row from a benchmark item."""
    marked = decontaminate.benchmark_hits(apart(docs), read_table(spark, sf_dir, "benchmark"))
    marked = stored(marked.select("doc_id", "text", "given", (F.size("hits") > 0).alias("hit")), "contamination")
    return together(marked.where("not hit"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with whether they decode to its exact text."""
    coded = bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), vocabulary_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [("quality", keep_good), ("line_dedup", drop_repeats), ("near_dedup", keep_one_of_each),
          ("decontamination", drop_contaminated), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
