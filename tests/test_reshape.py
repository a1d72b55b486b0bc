"""Record reshaping helpers and reconciliation on small rows built here."""

from pyspark.sql import functions as F

from tidemark.functions import coerce as C
from tidemark.functions.maps import pairs_to_map
from tidemark.operators import quality as Q
from tidemark.operators import reshape as P


def test_split_properties(spark):
    df = spark.createDataFrame([({"$os": "iOS", "plan": "pro", "x": None},)], "p map<string,string>")
    lifted, custom = P.split_properties(F.col("p"), ["$os", "$city"])
    row = df.select(lifted["$os"].alias("os"), lifted["$city"].alias("city"), custom.alias("c")).first()
    assert (row.os, row.city, row.c) == ("iOS", None, {"plan": "pro", "x": None})


def test_pairs_to_map_skips_empty_and_keeps_last(spark):
    pairs = [{"name": "A", "value": "1"}, {"name": "", "value": "x"}, {"name": "B", "value": None},
             {"name": "A", "value": "2"}, {"name": "C", "value": "3"}, {"name": "C", "value": ""}]
    df = spark.createDataFrame([(pairs,)], "d array<struct<name:string,value:string>>")
    assert df.select(pairs_to_map(F.col("d")).alias("m")).first().m == {"A": "2", "C": "3"}


def test_unzip_stops_at_shorter_array_and_keeps_nulls(spark):
    df = spark.createDataFrame([(1, ["t1", "t2", "t3"], [1.0, None])], "id long, ts array<string>, v array<double>")
    rows = P.unzip_series(df, "ts", "v").collect()
    assert [(r.ts, r.value) for r in rows] == [("t1", 1.0), ("t2", None)]


def test_drop_malformed_and_flatten(spark):
    # Records made up for the test.
    df = spark.createDataFrame([('{"id": 1, "a": {"b": "x"}}',), ('{"id": ""}',), ("[1]",), ('{"a": 1}',)], "j string")
    df = df.withColumn("rec", F.try_parse_json("j"))
    kept = P.drop_malformed(df, "rec", ["id"])
    flat = P.flatten_paths(kept, "rec", {"ab": ("a", "b"), "missing": ("a", "z", "q")})
    assert [(r.ab, r.missing) for r in flat.collect()] == [("x", None)]


def test_stamp_context(spark):
    df = spark.createDataFrame([(1,)], "x long")
    out = P.stamp_context(df, read_time=F.lit("2025-03-01T00:00:00Z").cast("timestamp"), owner="o").first()
    assert out.owner == "o" and out.generated_timestamp == 1740787200000


def test_reconcile_finds_rows_that_did_not_land(spark):
    written = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, name string")
    landed = spark.createDataFrame([(1, ("a",)), (2, (None,))], "key long, props struct<name:string>")
    missing = Q.reconcile(written, landed, {"id": "key", "name": "props.name"})
    assert [r.id for r in missing.collect()] == [3]


def test_association_ids(spark):
    assoc = '{"companies": {"results": [{"id": "7"}, {"type": "x"}, {"id": ""}]}, "deals": ["1", 2]}'
    df = spark.createDataFrame([(assoc,), ("not json",), (None,)], "a string").withColumn("v", F.try_parse_json("a"))
    rows = df.select(P.association_ids(F.col("v"), "companies").alias("c"),
                     P.association_ids(F.col("v"), "deals").alias("d")).collect()
    assert [(r.c, r.d) for r in rows] == [(["7", "", ""], ["1", "2"]), ([], []), ([], [])]


def test_boolean_text_rules(spark):
    df = spark.createDataFrame([("TRUE",), ("no",), ("",), ("maybe",), (None,)], "s string")
    assert [r.b for r in df.select(C.text_to_boolean(F.col("s")).alias("b")).collect()] == [True, False, False, True, None]
