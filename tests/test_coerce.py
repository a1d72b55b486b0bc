"""Coercion vectors: loosely typed JSON values to Spark types, no UDF."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import coerce as C


def one(spark, json_text, fn):
    df = spark.createDataFrame([(json_text,)], "j string")
    return df.select(fn(F.try_parse_json("j")).alias("x")).first().x


@pytest.mark.parametrize("text,want", [
    ('"3.9"', 3), ('"-3.9"', -3), ('"1999.0"', 1999), ("2.7", 2), ("42", 42), ('""', None), ('"abc"', None),
    ("null", None), ("true", None), ('"12345678901234567"', 12345678901234567),
])
def test_integers(spark, text, want):
    assert one(spark, text, C.long_value) == want


@pytest.mark.parametrize("text,want", [
    ('"T"', True), ('"Yes"', True), ('"y"', True), ('"1"', True), ('"42"', True), ('"other"', True),
    ('"F"', False), ('"No"', False), ('"n"', False), ('"0"', False), ('""', False), ("0", False), ("1", True),
    ("true", True), ("false", False), ("null", None), ('" yes"', True),
])
def test_booleans(spark, text, want):
    assert one(spark, text, C.boolean_value) is want


@pytest.mark.parametrize("text", ['"2024-01-15"', '"01/15/2024"', '"15-01-2024"', '"2024/01/15"',
                                  '"2024-01-15T10:30:00Z"'])
def test_dates(spark, text):
    assert one(spark, text, C.date_value) == dt.date(2024, 1, 15)


def test_bad_date_is_null(spark):
    assert one(spark, '"not-a-date"', C.date_value) is None
    assert one(spark, '"2025-02-30"', C.date_value) is None


@pytest.mark.parametrize("text,want", [
    ('"2024-01-15T10:30:00"', dt.datetime(2024, 1, 15, 10, 30)),
    ('"2024-01-15T10:30:00Z"', dt.datetime(2024, 1, 15, 10, 30)),
    ('"2024-01-15T10:30:00+05:00"', dt.datetime(2024, 1, 15, 5, 30)),
    ('"2024-01-15 10:30:00"', dt.datetime(2024, 1, 15, 10, 30)),
    ("1705315800.5", dt.datetime(2024, 1, 15, 10, 50, 0, 500000)),
    ('"1705315800"', dt.datetime(2024, 1, 15, 10, 50)),
    ('"2024"', dt.datetime(1970, 1, 1, 0, 33, 44)),
    ('"2024-01"', None),
])
def test_timestamps(spark, text, want):
    assert one(spark, text, C.timestamp_value) == want


@pytest.mark.parametrize("text,want", [
    ('"SGVsbG8gV29ybGQ="', b"Hello World"), ('"48656c6c6f"', b"Hello"), ('"plain text!"', b"plain text!"),
    ("[72,101,108,108,111]", b"Hello"), ("null", None),
])
def test_binary(spark, text, want):
    got = one(spark, text, C.binary_value)
    assert (bytes(got) if got is not None else None) == want


def test_text_keeps_json_forms(spark):
    df = spark.createDataFrame([('{"a": 123, "b": 3.5, "c": true, "d": {"z": 1, "a": 2}, "e": "x", "f": 1740842222.5}',)],
                               "j string")
    v = F.try_parse_json("j")
    row = df.select(*[C.ordered_text(v, F.col("j"), k).alias(k) for k in "abcdef"]).first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f) == ("123", "3.5", "true", '{"z":1,"a":2}', "x", "1740842222.5")


def test_decimal_is_exact(spark):
    assert one(spark, '"1208.24"', lambda v: C.decimal_value(v, 18, 2)) == decimal.Decimal("1208.24")


def test_arrays_wrap_a_lone_object(spark):
    fields = {"id": C.long_value, "name": C.text_value}
    got = one(spark, '{"id": "5", "name": "x", "color": "red"}', lambda v: C.struct_array_value(v, fields))
    assert [tuple(r) for r in got] == [(5, "x")]
    got = one(spark, '[{"id": 1, "name": "a"}, 7]', lambda v: C.struct_array_value(v, fields))
    assert got[0].id == 1 and got[1] is None


def test_no_python_udf_in_coercion_plans(spark):
    df = spark.createDataFrame([('{"a": "1"}',)], "j string")
    v = F.try_parse_json("j")
    plan = df.select(C.long_value(v), C.boolean_value(v), C.timestamp_value(v), C.binary_value(v))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
