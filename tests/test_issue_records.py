"""Issue records typed by their nested schema, against plain Python and on broken ones."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from tests import plain
from tests.helpers import data_dir
from tidemark.connectors import github


def values(x):
    """Rows as tuples at every depth."""
    if isinstance(x, (list, tuple)):
        return type(x)(map(values, x)) if type(x) is list else tuple(map(values, x))
    return x


def typed_records(found):
    names = [c for c in found.columns if c not in ("page_id", "position", "repository_owner", "repository_name")]
    return {(r.page_id, r.position): (r.repository_owner, r.repository_name, tuple(values(r[c]) for c in names)) for r in found.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_given_pages(spark, scale, tmp_path):
    good, bad = plain.issue_records(data_dir(scale), T.StructType.fromDDL(github.ISSUE_SCHEMA))
    found = github.issue_records_typed(spark, data_dir(scale), str(tmp_path / "q"))
    assert typed_records(found) == good
    rejected = spark.read.parquet(f"{tmp_path}/q").where("not accepted and position is not null")
    assert {(r.page_id, r.position) for r in rejected.collect()} == bad


def test_bad_records_cost_no_others(spark, tmp_path):
    # Made up for the test: records that break the schema in one way each, and pages that can't be read.
    records = ['{"id": 1, "number": "7.9", "locked": [], "comments": true, "labels": {"id": 3, "default": "no"}, "extra": 1}',
               '{"id": 2, "number": 2, "id": 2}', '{"id": 3}', "{}", "null", "[1]", '{"id": 4, "number": "x"}',
               '{"id": 5, "number": 5, "user": {}}', '{"id": 6, "number": 6, "assignees": [{"id": 1}, {"id": "one"}]}',
               '{"id": 7, "number": 7, "reactions": 3}', '{"id": 8, "number": 8, "title": {"a": [1, true]}, "user": null}']
    bodies = ["[" + ", ".join(records) + "]", '[{"id": 9, "number"', "[]", None]
    pages = [(k, "github", "issues", "/repos/a/b/issues?page=1", dt.datetime(2025, 3, 1), 200, None, body) for k, body in enumerate(bodies)]
    spark.createDataFrame(pages, "page_id long, source string, table_name string, request string, fetched_at timestamp, status_code int, "
                                 "link_header string, body string").write.parquet(str(tmp_path / "landed_pages.parquet"))
    found = {r.position: r for r in github.issue_records_typed(spark, str(tmp_path), str(tmp_path / "q")).collect()}
    assert found.keys() == {0, 10}
    first = found[0]
    assert (first.number, first.locked, first.comments, first.labels[0].id, first.labels[0].default) == (7, False, 1, 3, False)
    assert json.loads(found[10].title) == {"a": [1, True]}
    rejected = spark.read.parquet(str(tmp_path / "q")).where("not accepted").collect()
    assert {(r.page_id, r.position): r.reason for r in rejected} == {
        (0, 1): "record: not readable", (0, 2): "number: missing", (0, 3): "record: empty object", (0, 4): "record: not an object",
        (0, 5): "record: not an object", (0, 6): "number: not a number", (0, 7): "user: empty object", (0, 8): "assignees[].id: not a number",
        (0, 9): "reactions: not an object", (1, None): "page: not readable", (3, None): "page: not readable"}
