"""Reports across landed tables, against plain Python."""

import pytest

from tests import plain
from tests.helpers import data_dir
from tidemark.connectors import reports


@pytest.fixture(params=["sf0.001", "sf0.01"])
def root(request):
    return data_dir(request.param)


def test_payments_and_their_ledger(spark, root):
    found = reports.payment_ledger_reconcile(spark, root)
    assert {tuple(r) for r in found.select("record_id", "currency", "expected_amount", "booked_amount", "status").collect()} == plain.ledger(root)


def test_review_times(spark, root):
    found = {tuple(x.replace(tzinfo=plain.UTC) if hasattr(x, "tzinfo") else x for x in r) for r in reports.pull_request_review_times(spark, root).collect()}
    assert found == plain.review_times(root)


def test_missing_references(spark, root):
    found = {tuple(r) for r in reports.missing_references(spark, root).collect()}
    assert found == plain.missing_references(root, reports.TICKET_REFERENCES)
