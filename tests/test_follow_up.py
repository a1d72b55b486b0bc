"""Reports on records over time, against their SQL."""

import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import cloudwatch, hubspot, zendesk

CASES = [
    (zendesk.ticket_first_replies, zendesk.FIRST_REPLIES_SQL),
    (hubspot.crm_property_drift, hubspot.PROPERTY_DRIFT_SQL),
    (hubspot.deal_stages_daily, hubspot.DEAL_STAGES_SQL),
    (cloudwatch.metric_anomalies, cloudwatch.ANOMALIES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_expected_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)
