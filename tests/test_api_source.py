"""The paging source over recorded responses (made up for the test, no network)."""

import json

import pytest
from pyspark.errors import PySparkException

from tidemark.sources import api
from tidemark.sources import pages as S

BASE = "https://api.example.test"


def issue(i, updated):
    return {"id": i, "number": i, "title": f"t{i}", "state": "open", "updated_at": updated}


def record(path, responses):
    with open(path, "w", encoding="utf-8") as fh:
        for r in responses:
            fh.write(json.dumps(r) + "\n")
    return str(path)


def link(url):
    return f'<{BASE}{url}>; rel="next", <{BASE}/last>; rel="last"'


@pytest.fixture()
def recorded(tmp_path):
    responses = [
        {"url": f"{BASE}/repos/o/a/issues?page=1", "status": 200, "link": link("/repos/o/a/issues?page=2"),
         "body": json.dumps([issue(1, "2025-03-01T00:00:00Z"), issue(2, "2025-03-02T00:00:00Z")])},
        {"url": f"{BASE}/repos/o/a/issues?page=2", "status": 200, "link": None,
         "body": json.dumps([issue(1, "2025-03-03T00:00:00Z"), "not an object"])},
        {"url": f"{BASE}/repos/o/b/issues?page=1", "status": 200, "link": None,
         "body": json.dumps([issue(3, "2025-03-01 08:00:00")])},
        {"url": f"{BASE}/v1/charges?limit=2", "status": 200, "link": None,
         "body": json.dumps({"data": [{"id": "ch_1"}, {"id": "ch_2"}], "has_more": True})},
        {"url": f"{BASE}/v1/charges?limit=2&starting_after=ch_2", "status": 200, "link": None,
         "body": json.dumps({"data": [{"id": "ch_3"}], "has_more": False})},
    ]
    return record(tmp_path / "pages.jsonl", responses)


def read(spark, recorded, starts, **opts):
    api.register(spark)
    options = {"transport": "recorded", "recorded": recorded, "base_url": BASE, "starts": "\n".join(starts),
               "source": "github", "table": "issues", **opts}
    return spark.read.format("tidemark_pages").options(**options).load()


def test_link_paging_one_partition_per_repository(spark, recorded):
    pages = read(spark, recorded, ["/repos/o/a/issues?page=1", "/repos/o/b/issues?page=1"])
    assert pages.rdd.getNumPartitions() == 2
    assert sorted(r.request for r in pages.collect()) == [
        "/repos/o/a/issues?page=1", "/repos/o/a/issues?page=2", "/repos/o/b/issues?page=1"]
    recs = S.issue_records(pages)
    assert recs.count() == 4


def test_cursor_paging_follows_starting_after(spark, recorded):
    pages = read(spark, recorded, ["/v1/charges?limit=2"], style="starting_after", source="stripe", table="charges")
    assert pages.count() == 2
    assert S.charge_records(pages).count() == 3


def test_capped_read_fails_instead_of_returning_part(spark, recorded):
    with pytest.raises(PySparkException, match="refusing a partial read"):
        read(spark, recorded, ["/repos/o/a/issues?page=1"], max_pages="1").collect()


def test_next_link_parsing():
    assert api.next_from_link('<u2>; rel="next", <u9>; rel="last"') == "u2"
    assert api.next_from_link('<u9>; rel="last"') is None
    assert api.next_from_link(None) is None


def test_time_slices_clip_the_last():
    starts = api.slice_starts("/export?from={start}&to={end}", "2025-03-01", "2025-03-17")
    assert starts == ["/export?from=2025-03-01&to=2025-03-07", "/export?from=2025-03-08&to=2025-03-14",
                      "/export?from=2025-03-15&to=2025-03-17"]


def test_stream_reads_time_ranges_and_resumes(spark, tmp_path):
    def slice_url(a, b):
        return f"{BASE}/export?from={a}&to={b}"

    hours = ["2025-03-01T00:00:00Z", "2025-03-01T01:00:00Z", "2025-03-01T02:00:00Z", "2025-03-01T03:00:00Z"]
    responses = [{"url": slice_url(a, b), "status": 200, "link": None,
                  "body": json.dumps([issue(i, a)])} for i, (a, b) in enumerate(zip(hours, hours[1:]))]
    recorded = record(tmp_path / "slices.jsonl", responses)
    api.register(spark)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run(end):
        stream = (spark.readStream.format("tidemark_pages")
                  .options(transport="recorded", recorded=recorded, base_url=BASE, source="github", table="issues",
                           template="/export?from={start}&to={end}", start=hours[0], end=end, step_seconds="3600")
                  .load())
        q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt) \
            .trigger(availableNow=True).start()
        q.awaitTermination()

    run(hours[2])
    assert spark.read.parquet(out).count() == 2
    run(hours[3])
    got = sorted(r.request for r in spark.read.parquet(out).collect())
    assert got == sorted(slice_url(a, b)[len(BASE):] for a, b in zip(hours, hours[1:]))
