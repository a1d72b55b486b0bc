import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import catalog as G
from tidemark.connectors import cloudwatch, hubspot, mixpanel, zendesk
from tidemark.plans import ingest as I
from tidemark.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_plan_matches_expected_sql_and_lands(spark, scale, tmp_path):
    root = data_dir(scale)
    dest = str(tmp_path / "dest")
    plan = G.ingest_all_tables(spark, root, destinations=dest)
    assert_same(plan, G.INGEST_PLAN_SQL, root)
    charges = spark.read.parquet(I.Destinations(dest).path(spark, "stripe/payments_charges") + "/changes/*")
    assert charges.count() > 0


def test_rerun_resumes_from_stored_offsets(spark, tmp_path):
    root = data_dir("sf0.001")
    dest = str(tmp_path / "dest")
    G.ingest_all_tables(spark, root, destinations=dest)
    first = spark.read.parquet(I.Destinations(dest).path(spark, "stripe/payments_charges") + "/changes/*").count()
    plan = next(p for p in I.plan_rows(I.resolve_plan(read_table(spark, root, "connector_tables"))) if p.table_id == "zendesk.tickets")

    def history():
        table = I.landed_table(plan, G.READERS[plan.table_id](root), I.Destinations(dest).path(spark, plan.folder))
        return {tuple(r) for r in table.current(spark).select("id", "valid_from", "valid_to").collect()}

    versions = history()
    G.ingest_all_tables(spark, root, destinations=dest)
    again = spark.read.parquet(I.Destinations(dest).path(spark, "stripe/payments_charges") + "/changes/*").count()
    assert first == again
    assert history() == versions
    assert versions


# Made-up rows: key, sequence in minutes, value.
FIRST, LATER = [(1, 10, "a"), (2, 10, "a"), (3, 10, "a")], [(1, 5, "late"), (4, 10, "same instant"), (2, 12, "b")]


def numbered(rows):
    return [(k, dt.datetime(2025, 3, 1, 0, m), v) for k, m, v in rows]


@pytest.mark.parametrize("mode, scd", [("append", "APPEND_ONLY"), ("cdc_with_deletes", "SCD_TYPE_1"),
                                       ("cdc_with_deletes", "SCD_TYPE_2")])
def test_rerun_lands_late_rows_and_late_deletes(spark, tmp_path, mode, scd):
    root, dest = str(tmp_path / "raw"), I.Destinations(str(tmp_path / "dest"))
    plan = I.TablePlan("made.up", mode, scd, ["k"], "at", "up", "landed")
    feed = I.Feed("rows", lambda rows: rows, "gone", lambda rows: rows.select("k", "at"))

    def arrive(name, rows):
        spark.createDataFrame(numbered(rows), "k long, at timestamp, v string").write.mode("append").parquet(f"{root}/{name}.parquet")

    arrive("rows", FIRST)
    arrive("gone", [(9, 1, None)])
    I.land(spark, plan, root, feed, dest)
    arrive("rows", LATER)
    arrive("gone", [(3, 11, None), (2, 11, None)])  # the delete of key 2 is older than its last change
    for _ in range(2):
        base = I.land(spark, plan, root, feed, dest)
        if mode == "append":
            got = [(r.k, r.at.minute, r.v) for r in spark.read.parquet(f"{base}/data").collect()]
            assert sorted(got) == sorted(FIRST + LATER)
        elif scd == "SCD_TYPE_1":
            got = {(r.k, r.v) for r in I.landed_table(plan, feed, base).current(spark).collect()}
            assert got == {(1, "a"), (2, "b"), (4, "same instant")}
        else:
            got = {(r.k, r.v, r.valid_from.minute, r.valid_to and r.valid_to.minute)
                   for r in I.landed_table(plan, feed, base).current(spark).collect()}
            assert got == {(1, "late", 5, 10), (1, "a", 10, None), (2, "a", 10, 11), (2, "b", 12, None),
                           (3, "a", 10, 11), (4, "same instant", 10, None)}


def rewrite(path, rows):
    """One file under the same name, written again a little later."""
    kinds = pa.schema([("k", pa.int64()), ("at", pa.timestamp("us", "UTC")), ("v", pa.string())])
    pq.write_table(pa.Table.from_pylist([dict(zip(kinds.names, row, strict=True)) for row in numbered(rows)], kinds), path)
    os.utime(path, (time.time() + len(rows), time.time() + len(rows)))


@pytest.mark.parametrize("scd", ["SCD_TYPE_1", "SCD_TYPE_2"])
def test_rewritten_file_loses_nothing(spark, tmp_path, scd):
    dest, plan = I.Destinations(str(tmp_path / "dest")), I.TablePlan("made.up", "cdc", scd, ["k"], "at", "up", "landed")
    feed = I.Feed("rows", lambda rows: rows)
    rewrite(str(tmp_path / "rows.parquet"), FIRST)
    I.land(spark, plan, str(tmp_path), feed, dest)
    rewrite(str(tmp_path / "rows.parquet"), FIRST + LATER)
    base = I.land(spark, plan, str(tmp_path), feed, dest)
    got = I.landed_table(plan, feed, base).current(spark)
    if scd == "SCD_TYPE_2":
        assert got.count() == len(FIRST + LATER)
        got = got.where("is_current")
    assert {(r.k, r.v) for r in got.collect()} == {(1, "a"), (2, "b"), (3, "a"), (4, "same instant")}


def test_rewritten_file_of_an_appended_table_is_refused(spark, tmp_path):
    dest, plan = I.Destinations(str(tmp_path / "dest")), I.TablePlan("made.up", "append", "APPEND_ONLY", ["k"], "at", "up", "landed")
    rewrite(str(tmp_path / "rows.parquet"), FIRST)
    I.land(spark, plan, str(tmp_path), I.Feed("rows", lambda rows: rows), dest)
    rewrite(str(tmp_path / "rows.parquet"), FIRST + LATER)
    with pytest.raises(ValueError, match="written again"):
        I.land(spark, plan, str(tmp_path), I.Feed("rows", lambda rows: rows), dest)


def test_contradictory_listing_is_refused_alone(spark, tmp_path):
    dest, plan = I.Destinations(str(tmp_path / "dest")), I.TablePlan("made.up", "snapshot", "SCD_TYPE_1", ["k"], None, "up", "landed")
    rows = [(1, 1, "a"), (1, 2, "a"), (2, 1, "b"), (2, 1, "c"), (3, 1, "a"), (3, 3, "a")]
    spark.createDataFrame(rows, "n long, k long, v string").write.parquet(str(tmp_path / "rows.parquet"))
    base = I.land(spark, plan, str(tmp_path), I.Feed("rows", lambda rows: rows, version="n", tracked=["v"]), dest)
    found = spark.read.parquet(dest.latest_run(spark, plan.folder))
    assert {(r.k, r.v, r.since) for r in found.collect()} == {(1, "a", 1), (3, "a", 3)}
    assert [tuple(r) for r in spark.read.parquet(f"{base}/refused/*").collect()] == [(2, '{"k":1}')]


def test_destinations_are_kept_between_runs(spark, tmp_path):
    root = data_dir("sf0.001")
    for job, sql in ((hubspot.crm_current_state, hubspot.CRM_CURRENT_SQL), (cloudwatch.cloudwatch_metrics_ingest, cloudwatch.INGEST_SQL),
                     (mixpanel.events_append_log, mixpanel.APPEND_LOG_SQL), (zendesk.ticket_comments, zendesk.TICKET_COMMENTS_SQL)):
        for _ in range(2):
            assert_same(job(spark, root, destination=str(tmp_path / job.__name__)), sql, root)


def test_snapshot_names_its_latest_run(spark, tmp_path):
    dest = I.Destinations(str(tmp_path / "dest"))
    assert dest.latest_run(spark, "a/b") is None
    dest.record_run(spark, "a/b", "first")
    dest.record_run(spark, "a/b", "second")
    assert dest.latest_run(spark, "a/b").endswith("/runs/second")


def test_unknown_ingestion_type_raises_when_strict(spark, tmp_path):
    root = data_dir("sf0.001")
    with pytest.raises(ValueError, match="unknown ingestion type"):
        I.land_catalog(spark, spark.read.parquet(f"{root}/connector_tables.parquet"), root, G.READERS,
                       I.Destinations(str(tmp_path / "d")), strict=True)


def test_full_refresh_is_repeatable(spark, tmp_path):
    root = data_dir("sf0.01")
    dest = str(tmp_path / "dest")
    assert_same(G.full_refresh_tickets(spark, root, destinations=dest), G.FULL_REFRESH_SQL, root)
    assert_same(G.full_refresh_tickets(spark, root, destinations=dest), G.FULL_REFRESH_SQL, root)
