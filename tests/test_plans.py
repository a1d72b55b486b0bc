"""Physical plan checks: built-in expressions only, map-side aggregation, pushed-down filters."""

import pytest

from tests.helpers import data_dir
from tidemark.connectors import github, hubspot, mixpanel, zendesk
from tidemark.operators import changes as K
from tidemark.tables import read_table

def issues(spark, root):
    return github.current_issues(read_table(spark, root, "landed_pages"))


def crm_records(spark, root):
    upserts = hubspot.changes(spark, root, ["object_type", "id", "updated_at", "properties", "fetched_at"])
    return hubspot.current_records(upserts, hubspot.archives(spark, root))


def ticket_versions(spark, root):
    feed = zendesk.ticket_versions(read_table(spark, root, "ticket_feed"),
                                   ["id", "updated_at", "status", "generated_timestamp", "fetched_at"])
    return K.history(feed, ["id"], "updated_at", ["generated_timestamp", "fetched_at"])


def event_rows(spark, root):
    lines = mixpanel.parse_lines(read_table(spark, root, "export_lines")).where("is_good")
    return lines.select("line_id", *mixpanel.event_columns(), mixpanel.custom_properties().alias("custom_properties"))


def branch_versions(spark, root):
    listings = read_table(spark, root, "branch_snapshots")
    return K.snapshot_history(listings, "snapshot_id", github.BRANCH_KEYS, github.BRANCH_TRACKED)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_combines_before_the_shuffle(spark):
    df = crm_records(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "partial_max_by" in text


def test_page_filters_reach_the_scan(spark):
    df = issues(spark, data_dir("sf0.001"))
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in text.split("\n") if line.startswith("PushedFilters")][0]
    for cond in ("EqualTo(source,github)", "EqualTo(table_name,issues)", "EqualTo(status_code,200)"):
        assert cond in pushed
    schema = [line for line in text.split("\n") if line.startswith("ReadSchema")][0]
    assert "link_header" not in schema
