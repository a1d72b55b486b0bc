import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import hubspot as H

CASES = [
    (H.crm_current_state, H.CRM_CURRENT_SQL),
    (H.crm_history, H.CRM_HISTORY_SQL),
    (H.crm_tombstones, H.CRM_TOMBSTONES_SQL),
    (H.crm_property_types, H.PROPERTY_TYPES_SQL),
    (H.crm_association_ids, H.ASSOCIATION_IDS_SQL),
    (H.company_contact_counts, H.COMPANY_CONTACTS_SQL),
    (H.crm_contacts_typed, H.CONTACTS_TYPED_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_crm_jobs_match_expected_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


def test_contact_columns_follow_catalog_order(spark):
    df = H.crm_contacts_typed(spark, data_dir("sf0.001"))
    assert df.columns[:4] == ["id", "updated_at", "email", "firstname"]
    assert "old_score" not in df.columns
    assert dict(df.dtypes)["is_subscribed"] == "boolean"
    assert dict(df.dtypes)["hs_lead_score"] == "bigint"
