import pytest
from tidemark.sources import pages as P


def test_a_faulty_record_costs_no_other(spark):
    # Made up for the test: one record names a field twice, and one body is cut off.
    good, twice = '{"id": 1, "number": 1}', '{"id": 2, "id": 3}'
    rows = [(1, "github", "issues", f"[{good}, {twice}, null]"), (2, "stripe", "charges", f'{{"data": [{twice}, {good}]}}'), (3, "github", "issues", f"[{good}, {{")]
    pages = spark.createDataFrame(rows, "page_id long, source string, table_name string, body string").selectExpr(
        "*", "200 as status_code", "'/x' as request", "timestamp'2025-03-01' as fetched_at")
    found = P.issue_elements(pages).unionByName(P.charge_elements(pages))
    assert {(r.page_id, r.position, r.ok) for r in found.selectExpr("*", "rec is not null and not is_variant_null(rec) as ok").collect()} == {
        (1, 0, True), (1, 1, False), (1, 2, False), (2, 0, False), (2, 1, True)}
    assert P.issue_records(pages).count() == 1 and P.object_elements(pages, "stripe", "charges", "data").count() == 2
