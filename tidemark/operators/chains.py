"""Chains of rows that each name the next one, followed to their ends in a few rounds of doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.publish import write_table


def _follow(links: DataFrame) -> DataFrame:
    """``id``, the id it leads ``at``, the ``steps`` to it, whether it is an end (``done``), and the ``least`` id passed.

    Every round doubles the steps that are known.  Ids that lead into a circle
    never get done; after as many steps as there are ids they are on it.
    """
    spark, n, reached = links.sparkSession, links.count(), 1
    known = links.select("id", F.coalesce("next", "id").alias("at"), F.col("next").isNotNull().cast("long").alias("steps"),
                         F.col("next").isNull().alias("done"), F.col("id").alias("least"))
    while True:
        known = write_table(spark, known, "chains")
        if reached > 2 * n or known.where("not done").isEmpty():
            return known
        ahead = known.select(F.col("id").alias("at"), F.col("at").alias("to"), F.col("steps").alias("more"), F.col("done").alias("ends"), F.col("least").alias("low"))
        known = known.where("done").unionByName(known.where("not done").join(ahead, "at").select(
            "id", F.col("to").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done"), F.least("least", "low").alias("least")))
        reached *= 2


def follow_chains(links: DataFrame) -> DataFrame:
    """For every ``id`` the last one its chain reaches (``last``) and the number of ids in the chain (``length``).

    ``links`` has unique ids and the ``next`` of each, null at an end.  A chain
    that would return to one of its ids ends there: ``back`` is the id it would
    return to, else null.
    """
    known = _follow(links)
    ends = known.where("done").select("id", F.col("at").alias("last"), (F.col("steps") + 1).alias("length"), F.lit(None).cast("long").alias("back"))
    endless = known.where("not done")
    if endless.isEmpty():
        return ends
    # After so many steps every id of a circle is where some id leads, and the least id passed names the circle.
    circles = endless.join(endless.select(F.col("at").alias("id")).distinct(), "id", "left_semi").select("id", F.col("least").alias("circle"))
    sizes = circles.groupBy("circle").agg(F.count("*").alias("size"))
    circles = circles.join(sizes, "circle").select("id", "size")
    before = links.join(circles.select(F.col("id").alias("next")), "next", "left_semi").select(F.col("id").alias("last"), F.col("next").alias("back"))
    on_circle = before.join(circles.select(F.col("id").alias("last")), "last", "left_semi")
    cut = links.join(endless.select("id"), "id", "left_semi").join(circles, "id", "left").select(
        "id", F.when(F.col("size").isNull(), F.col("next")).alias("next"))
    entered = _follow(cut).select("id", F.col("at").alias("back"), "steps")
    around = entered.join(circles.select(F.col("id").alias("back"), "size"), "back").join(on_circle, "back")
    return ends.unionByName(around.select("id", "last", (F.col("steps") + F.col("size")).alias("length"), "back"))
