"""Keyed Parquet state and streaming jobs on small rows built here."""

import datetime as dt
import os

from tidemark.operators import changes as K
from tidemark.streaming import jobs, state as stored
from tidemark.streaming.state import HistoryTable, KeyedTable

T0 = dt.datetime(2025, 3, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def table(path):
    return KeyedTable(path, ["k"], ["seq", K.DELETE_FLAG, "fetched"], deleted=K.DELETE_FLAG)


def batch(spark, rows):
    return spark.createDataFrame(rows, f"k long, seq timestamp, v string, fetched long, {K.DELETE_FLAG} boolean")


def state(spark, t):
    return {(r.k, r.v) for r in t.current(spark).collect()}


def test_tombstones_survive_batches_and_replays(spark, tmp_path):
    t = table(str(tmp_path / "t"))
    t.merge(batch(spark, [(1, at(1), "a", 1, False), (2, at(1), "a", 1, False)]), 0)
    t.merge(batch(spark, [(1, at(5), None, 2, True)]), 1)
    # A late upsert older than the delete stays deleted; a newer one revives key 2 only.
    t.merge(batch(spark, [(1, at(3), "late", 3, False), (2, at(9), "b", 3, False)]), 2)
    assert state(spark, t) == {(2, "b")}
    t.merge(batch(spark, [(1, at(3), "late", 3, False), (2, at(9), "b", 3, False)]), 2)
    assert state(spark, t) == {(2, "b")}
    t.merge(batch(spark, [(1, at(6), "revived", 4, False)]), 3)
    assert state(spark, t) == {(1, "revived"), (2, "b")}


def test_batch_stopped_half_way_is_written_again(spark, tmp_path):
    t = table(str(tmp_path / "t"))
    t.merge(batch(spark, [(1, at(1), "a", 1, False), (2, at(1), "a", 1, False)]), 0)
    second = batch(spark, [(1, at(5), None, 2, True), (3, at(5), "c", 2, False)])
    second.write.parquet(f"{t.log.path}/1")
    os.remove(f"{t.log.path}/1/_SUCCESS")  # as if the writer had been lost before the end
    assert state(spark, t) == {(1, "a"), (2, "a")}
    t.merge(second, 1)
    assert state(spark, t) == {(2, "a"), (3, "c")}


def test_history_after_a_delete_of_everything(spark, tmp_path):
    t = HistoryTable(str(tmp_path / "h"), ["k"], "seq", ["fetched"])
    t.merge(batch(spark, [(1, at(1), "a", 1, False)]), 0)
    for _ in range(2):
        t.merge(batch(spark, [(1, at(5), None, 2, True)]), 1)
        assert [(r.v, r.valid_from, r.valid_to, r.is_current) for r in t.current(spark).collect()] == [("a", at(1), at(5), False)]


def test_equal_sequence_delete_wins(spark, tmp_path):
    t = table(str(tmp_path / "t"))
    t.merge(batch(spark, [(1, at(1), "a", 1, False), (1, at(1), None, 0, True)]), 0)
    assert state(spark, t) == set()


def test_ticket_stream_resumes_after_stop(spark, tmp_path):
    rows = [
        (1, "2025-03-01T10:00:00Z", "new", None, None, 10, at(1)),
        (1, "2025-03-02T10:00:00+02:00", "open", "low", 5, 20, at(2)),
        (2, None, "new", None, None, 30, at(3)),
        (1, "2025-03-01T12:00:00Z", "pending", None, None, 15, at(4)),  # late, older than the open version
        (2, "2025-03-03T00:00:00Z", "solved", "high", 7, 40, at(5)),
        (2, "2025-03-03T00:00:00Z", "solved", "high", 7, 40, at(6)),  # replayed row
    ]
    schema = "id long, updated_at string, status string, priority string, assignee_id long, " \
             "generated_timestamp long, fetched_at timestamp"
    landing = str(tmp_path / "landing")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).write.mode("append").parquet(landing)
        if i == 2:
            target, checkpoint = str(tmp_path / "tickets"), str(tmp_path / "ckpt")
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
            jobs.drain(jobs.apply_ticket_stream(stream, target, checkpoint))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.drain(jobs.apply_ticket_stream(stream, target, checkpoint))
    got = {(r.id, r.status, r.priority) for r in jobs.ticket_table(target).current(spark).collect()}
    assert got == {(1, "open", "low"), (2, "solved", "high")}


def test_longer_logs_are_read_in_more_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "TASK_ROWS", 10)
    t = table(str(tmp_path / "t"))
    t.merge(batch(spark, [(k, at(1), "a", 1, False) for k in range(100)]), 0)
    t.merge(batch(spark, [(k, at(2), "b", 1, False) for k in range(50)]), 1)
    current = t.current(spark)
    assert current.rdd.getNumPartitions() == 15
    assert state(spark, t) == {(k, "b" if k < 50 else "a") for k in range(100)}


def test_issue_updates_build_only_the_columns_they_keep(spark):
    # Every micro-batch plans these expressions anew.  The page is made up for the test.
    body = '[{"id": "7", "updated_at": "2025-03-01 01:00:00", "state": "open", "title": "t", "labels": [{"name": "x"}]}]'
    pages = spark.createDataFrame(
        [(1, "github", "issues", "/repos/o/r/issues", T0, 200, body)],
        "page_id long, source string, table_name string, request string, fetched_at timestamp, status_code int, body string")
    updates = jobs.issue_updates(pages)
    assert [tuple(r) for r in updates.collect()] == [(7, dt.datetime(2025, 3, 1, 1), "open", T0, 1, 0)]
    plan = updates._jdf.queryExecution().analyzed().toString()
    assert "updated_at" in plan and "label_names" not in plan and "title" not in plan
