"""Change application on small change logs built here, including odd rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import changes as K

SCHEMA = "k long, seq long, v string"
DEL_SCHEMA = "k long, seq long"

# Changes in arrival order for six keys; None as value marks a delete.
LOG = [
    (1, 1, "a"), (1, 3, "c"), (1, 2, "b"),
    (2, 1, "a"), (2, 1, "a"),
    (3, 1, "a"), (3, 3, None), (3, 2, "b"),
    (4, 1, "a"), (4, 2, None), (4, 4, "d"),
    (5, 2, None),
    (6, 1, "a"), (6, 1, None),
]


def frames(spark, log):
    ups = spark.createDataFrame([r for r in log if r[2] is not None], SCHEMA)
    dels = spark.createDataFrame([(k, s) for k, s, v in log if v is None], DEL_SCHEMA)
    return ups, dels


def scd1(spark, log):
    ups, dels = frames(spark, log)
    return {(r.k, r.v) for r in K.current_state(ups, ["k"], "seq", deletes=dels).collect()}


def scd2(spark, log):
    ups, dels = frames(spark, log)
    return {(r.k, r.v, r.valid_from, r.valid_to, r.is_current)
            for r in K.history(ups, ["k"], "seq", deletes=dels).collect()}


def test_type1_edge_cases(spark):
    assert scd1(spark, LOG) == {(1, "c"), (2, "a"), (4, "d")}


def test_type2_edge_cases(spark):
    assert scd2(spark, LOG) == {
        (1, "a", 1, 2, False), (1, "b", 2, 3, False), (1, "c", 3, None, True),
        (2, "a", 1, None, True),
        (3, "a", 1, 2, False), (3, "b", 2, 3, False),
        (4, "a", 1, 2, False), (4, "d", 4, None, True),
    }


def test_null_sequence_sorts_lowest(spark):
    ups = spark.createDataFrame([(1, None, "x"), (1, 5, "y")], SCHEMA)
    assert {(r.k, r.v) for r in K.current_state(ups, ["k"], "seq").collect()} == {(1, "y")}
    hist = {(r.v, r.valid_from, r.valid_to) for r in K.history(ups, ["k"], "seq").collect()}
    assert hist == {("x", None, 5), ("y", 5, None)}


def test_hot_key_history_spans_time_slices(spark):
    # One key with versions over many hours: slices are stitched into one timeline.
    base = dt.datetime(2025, 3, 1)
    rows = [(7, base + dt.timedelta(minutes=37 * i), f"v{i}") for i in range(200)]
    ups = spark.createDataFrame(rows, "k long, seq timestamp, v string")
    hist = sorted(K.history(ups, ["k"], "seq").collect(), key=lambda r: r.valid_from)
    assert len(hist) == 200
    for a, b in zip(hist, hist[1:]):
        assert a.valid_to == b.valid_from
    assert hist[-1].valid_to is None and hist[-1].is_current


@settings(max_examples=15, deadline=None)
@given(st.permutations(LOG), st.lists(st.sampled_from(LOG), max_size=6))
def test_order_and_replay_change_nothing(spark, shuffled, replays):
    assert scd1(spark, list(shuffled) + replays) == scd1(spark, LOG)
    assert scd2(spark, list(shuffled) + replays) == scd2(spark, LOG)


def test_snapshot_diff(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (2, "a", "y"), (2, "c", "z"), (3, "c", "z")]
    listings = spark.createDataFrame(rows, "v long, k string, sha string")
    got = {(r.v, r.k, r.change) for r in K.snapshot_changes(listings, "v", ["k"], ["sha"]).collect()}
    assert got == {(1, "a", "insert"), (1, "b", "insert"), (2, "a", "update"), (2, "b", "delete"),
                   (2, "c", "insert"), (3, "a", "delete")}
