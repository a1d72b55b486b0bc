"""Values at the edges of a type or of a page."""

from pyspark.sql import functions as F
from tidemark.functions import json as J
from tidemark.functions.coerce import text_to_long
from tidemark.functions.times import utc_iso_text
from tidemark.operators.quality import audit_table
from tidemark.sources import pages
from tidemark.sources.api import HttpsTransport


def test_long_fractions_are_cut_not_rounded(spark):
    texts = ["3.9999999999999999999", "-3.9999999999999999999", "12", "7.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(text_to_long(F.col("t")))
    assert [r[0] for r in df.collect()] == [3, -3, 12, 7]


def test_utc_text_in_the_hour_that_comes_twice(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_seconds(1762065000) t union all select cast(null as timestamp)")
        assert {r[0] for r in df.select(utc_iso_text(F.col("t"))).collect()} == {"2025-11-02T06:30:00Z", None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rows_a_microsecond_apart_are_no_repeats(spark):
    df = spark.sql("select 1 id, timestamp_micros(1000001) t union all select 1, timestamp_micros(1000002)")
    assert audit_table(df, "x", ["id"], "t", F.lit(True)).first()["repeat_rows"] == 0


def test_an_empty_last_page_ends_paging(spark):
    rows = [(1, "stripe", 200, None, '{"data": [], "has_more": true}')]
    df = spark.createDataFrame(rows, "page_id long, source string, status_code int, link_header string, body string")
    assert [tuple(r) for r in pages.page_continuations(df).collect()] == [(1, "stripe", None, True)]


def test_the_token_stays_with_its_host():
    transport = HttpsTransport("made-up-token", "api.example.com")
    assert "Authorization" in transport.headers("https://api.example.com/a?page=2")
    assert "Authorization" not in transport.headers("https://elsewhere.example.org/a?page=2")


def test_marking_numbers_takes_long_texts(spark):
    # Made up: many escapes, which a backtracking pattern could not take.
    text = '{"a": "' + r'\" 1 ' * 300_000 + '", "b": 2.50}'
    df = spark.createDataFrame([(text,)], "t string").select(J.keep_numbers(F.col("t")).alias("k")).select("k", J.restore_numbers(F.col("k")).alias("r"))
    row = df.first()
    assert row.r == text and row.k.count(J.NUMBER_MARK) == 1
