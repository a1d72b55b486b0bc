"""The prefix trie against one built from whole conversations in plain Python."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.llm import prefixes
from tidemark.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows):
    """Nodes of the trie, from the rebuilt texts themselves; ties of a turn must not occur."""
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [(role, text) for _, _, role, text in sorted(turns)] for c, turns in convs.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in convs}
    rebuilt = {c: tuple(convs.get(c - c % 20, [])[:taken[c]] + turns[taken[c]:]) for c, turns in convs.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(rebuilt[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def trie(turns):
    conv = F.col("conv_id")
    found = prefixes.prefix_trie(turns, conv - conv % 20, F.crc32(conv.cast("string")) % 4, 3)
    return sorted((tuple(row) for row in found.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_all_conversations(spark, scale):
    root = data_dir(scale)
    rows = [tuple(r) for r in read_table(spark, root, "conversations").select("conv_id", "turn", "role", "text").collect()]
    assert sorted((tuple(r) for r in prefixes.shared_openings(spark, root).collect()), key=repr) == plain_trie(rows)


def test_odd_rows(spark):
    # Made up for the test: nulls, missing bases, turnless results, copies, and one conversation with most of the turns.
    rows = [(c, t, "user" if t % 2 == 0 else None, f"turn {t} of {c % 3}") for c in range(41, 90) for t in range(c % 5)]
    rows += [(40, t, "user", "again and again") for t in range(900)]
    rows += [(61, None, "user", "first"), (None, 0, "user", "nobody's"), (400, 0, None, None), (402, 0, "user", ""), (403, 1, "a", "b")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7).withColumns({"depth": F.lit(1), "place": F.lit("x"), "slice": F.lit(None)})
    assert trie(turns) == plain_trie(rows)


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(20, 0, "user", "hello"), (20, 0, "user", "hello"), (20, 1, "assistant", "yes")]
    assert trie(spark.createDataFrame(rows, SCHEMA)) == plain_trie(rows)


def test_no_conversations(spark):
    assert trie(spark.createDataFrame([], SCHEMA)) == []
