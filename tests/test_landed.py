import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import landed as L

CASES = [
    (L.coerce_timestamps, L.RECORD_TIMES_SQL),
    (L.conform_landed_records, L.CONFORM_SQL),
    (L.page_continuations, L.CONTINUATIONS_SQL),
    (L.next_offsets, L.NEXT_OFFSETS_SQL),
    (L.audit_tables, L.AUDIT_SQL),
    (L.late_arrivals_daily, L.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_landed_jobs_match_expected_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


def test_quarantine_holds_rejected_records(spark, tmp_path):
    target = str(tmp_path / "quarantine")
    statuses = L.conform_landed_records(spark, data_dir("odd"), quarantine=target)
    rejected = statuses.where("status <> 'ok'").count()
    assert spark.read.parquet(target).count() == rejected
    assert set(r.status for r in spark.read.parquet(target).select("status").distinct().collect()) <= {
        "not_object", "empty_object", "missing_required"}
