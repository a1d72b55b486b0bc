"""Reports on product use, against their SQL and on made-up events."""

import json

import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import usage as U

CASES = [
    (U.event_sessions, U.SESSIONS_SQL),
    (U.purchase_funnel_daily, U.FUNNEL_SQL),
    (U.user_retention_weekly, U.RETENTION_SQL),
    (U.cohort_activity_daily, U.COHORT_ACTIVITY_SQL),
]
DAY = 1740787200  # 2025-03-01 00:00 UTC, a Saturday


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_usage_reports_match_expected_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


@pytest.fixture
def lines(spark, tmp_path):
    """Writes made-up events, given as (user, seconds after DAY, name), as an export."""
    def write(events, *others):
        texts = [json.dumps({"event": e, "properties": {"distinct_id": u, "time": t if isinstance(t, str) else DAY + t}}) for u, t, e in events]
        spark.createDataFrame([(i, x) for i, x in enumerate([*texts, *others])], "line_id long, line string").write.parquet(f"{tmp_path}/export_lines.parquet")
        return str(tmp_path)
    return write


def test_sessions_end_after_the_gap_only(spark, lines):
    root = lines([("a", 86000, "x"), ("a", 87800, " Purchase "), ("a", 87800, "Purchase"), ("a", 89600.5, "x"), ("b", 0, "x"), ("b", 0, "y"),
                  (None, 5, "x"), ("c", "soon", "x"), ("c", str(DAY), None)], "", "[1]", '{"event": "x"')
    found = U.event_sessions(spark, root).selectExpr("distinct_id", f"unix_micros(started_at) / 1e6 - {DAY}", f"unix_micros(ended_at) / 1e6 - {DAY}", "events", "purchases")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 86000, 87800, 2, 1), ("a", 89600.5, 89600.5, 1, 0), ("b", 0, 0, 2, 0), ("c", 0, 0, 1, 0)]


def test_funnel_steps_count_in_order_only(spark, lines):
    view, cart, checkout, purchase = U.FUNNEL
    root = lines([
        ("all", 1, view), ("all", 1, cart), ("all", 1, checkout), ("all", 1, purchase),
        # The only checkout before the purchase comes before the cart.
        ("early", 1, view), ("early", 2, checkout), ("early", 3, cart), ("early", 4, purchase), ("early", 5, checkout),
        ("back", 1, cart), ("back", 2, view), ("back", 3, purchase),
        ("none", 1, purchase), ("later", 86400, "x")])
    found = {str(r.day): tuple(r)[1:] for r in U.purchase_funnel_daily(spark, root).collect()}
    assert found == {"2025-03-01": (3, 2, 2, 1), "2025-03-02": (0, 0, 0, 0)}
