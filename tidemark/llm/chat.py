"""Chat formatting whose output reads back to exactly the turns it was made from.

A turn is written ``[INST]role[/INST]text</s>``.  ``read_back`` is the parser:
it cuts a formatted conversation at these three control strings.  Every turn
is written plainly first and read back; where the parser does not return the
source, because the text holds a control string or an escape, the turn is
written again with those escaped, which always reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
#: "&" goes first, so that entities already in a text survive.
ESCAPES = [("&", "&amp;"), ("[INST]", "&#91;INST]"), ("[/INST]", "&#91;/INST]"), ("</s>", "&lt;/s>")]


def escape(text: Column) -> Column:
    for plain, entity in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in reversed(ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text).

    Texts are unescaped.  A stretch that does not follow the template reads as
    a turn whose role and text are null.
    """
    none = F.lit(None).cast("string")
    turns = F.transform(F.split(formatted, CLOSE), lambda turn: F.split(turn, r"\[/?INST\]"))
    read = F.transform(turns, lambda p: F.when(
        (F.size(p) == 3) & (p[0] == ""), F.struct(unescape(p[1]).alias("role"), unescape(p[2]).alias("text"))
    ).otherwise(F.struct(none.alias("role"), none.alias("text"))))
    return F.filter(read, lambda turn, i: i < F.regexp_count(formatted, F.lit(CLOSE)))


def format_turn(role: Column, text: Column) -> tuple[Column, Column]:
    """Role and text as the template holds them: plain if they read back, else escaped."""
    plain = F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))
    same = read_back(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.when(same, role).otherwise(escape(role)), F.when(same, text).otherwise(escape(text))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns follow each other by ``turn``, ties by role and text;
    repeated rows are kept as repeated turns.  Null role or text counts as
    empty, and rows without ``conv_id`` form one conversation.  ``loss_spans``
    lists the (start, length) of every trained text in code points of
    ``formatted``, counted from 0; empty texts have a span of length 0.
    """
    role, text = format_turn(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    written = turns.select("conv_id", "turn", role.alias("written_role"), text.alias("written_text"),
                           (F.coalesce("role", F.lit("")) == trained_role).alias("trained"))
    before = Window.partitionBy("conv_id").orderBy("turn", "written_role", "written_text")
    size = F.char_length("written_role") + F.char_length("written_text") + len(OPEN + MIDDLE + CLOSE)
    placed = written.withColumn("end", F.sum(size.cast("long")).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    turn = F.struct(
        "end", F.concat(F.lit(OPEN), "written_role", F.lit(MIDDLE), "written_text", F.lit(CLOSE)).alias("turn"), "trained",
        F.struct((F.col("end") - len(CLOSE) - F.char_length("written_text")).alias("start"),
                 F.char_length("written_text").cast("long").alias("length")).alias("span"))
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.select(
        "conv_id", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss_spans"))


def conversation_digests(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format all conversations and digest what their formatted text reads back to.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_sha256`` what the formatted text has under the loss mask, unescaped.
    """
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = format_conversations(turns, trained_role).select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"), lines.alias("lines"), "loss")
    return read.select(
        "conv_id", "n_turns", F.sha2("lines", 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
