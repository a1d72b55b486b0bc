"""Landings driven by the table catalog, against plain Python over the same pages."""

import json

import pytest

from tests import plain
from tests.helpers import data_dir
from tidemark.connectors import hubspot, landed, objects
from tidemark.operators.chains import follow_chains


@pytest.fixture(params=["sf0.001", "sf0.01"])
def root(request):
    return data_dir(request.param)


def utc(time):
    return time and time.replace(tzinfo=plain.UTC)


def test_change_tables(spark, root):
    found = {(r.source, r.table_name, r.record_id): (r.destination, utc(r.sequence), r.page_id, json.loads(r.record))
             for r in objects.land_object_tables(spark, root).collect()}
    assert found == plain.object_tables(root)


def test_snapshot_tables(spark, root):
    found = {(r.source, r.table_name, r.parent, r.record_id): r.fields for r in objects.land_snapshot_tables(spark, root).collect()}
    assert found == plain.snapshot_tables(root)


def test_append_tables(spark, root, tmp_path):
    for _ in range(2):  # reading the same pages again adds nothing
        objects.land_append_tables(spark, root, str(tmp_path))
    found = spark.read.parquet(f"{tmp_path}/tables").drop("to_table_name").collect()
    assert len(found) == len({(r.table_name, r.record_id) for r in found})
    assert {tuple(r)[:2]: (*tuple(r)[2:7], utc(r.written_at), *tuple(r)[8:]) for r in found} == plain.append_tables(root)


def test_crm_runs(spark, root, tmp_path):
    found = hubspot.crm_landing_runs(spark, root, str(tmp_path / "runs"))
    assert sorted(map(tuple, found.collect())) == sorted(plain.crm_runs(root))
    live = spark.read.parquet(f"{tmp_path}/runs/state").where("not gone").count()
    assert live == hubspot.current_records(hubspot.changes(spark, root, ["object_type", "id", "updated_at", "fetched_at"]),
                                           hubspot.archives(spark, root)).count()


def test_page_repeats(spark, root):
    assert {tuple(r) for r in landed.landed_page_repeats(spark, root).collect()} == plain.page_repeats(root)


def test_read_chains(spark, root):
    assert {tuple(r) for r in objects.paged_read_chains(spark, root).collect()} == plain.read_chains(root)


def test_chains_with_circles(spark):
    # Chains of several lengths, two that run into a circle of three, one into a circle of one, and a circle nobody leads to.
    following = {1: 2, 2: 3, 3: None, 10: 11, 11: 12, 12: 13, 13: 14, 14: 12, 20: 13, 30: 31, 31: 31, 40: 41, 41: 40, 50: None} | {
        k: k + 1 for k in range(100, 137)} | {137: None}
    links = spark.createDataFrame(list(following.items()), "id long, next long")
    expected = set()
    for start in following:
        seen, now = [start], following[start]
        while now is not None and now not in seen:
            seen.append(now)
            now = following[now]
        expected.add((start, seen[-1], len(seen), now))
    assert {tuple(r) for r in follow_chains(links).collect()} == expected
