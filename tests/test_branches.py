import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same, data_dir
from tidemark.connectors import github as G
from tidemark.operators import changes as K

CASES = [
    (G.branch_snapshot_diff, G.BRANCH_DIFF_SQL),
    (G.branch_history, G.BRANCH_HISTORY_SQL),
    (G.branch_current_state, G.BRANCH_CURRENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_branch_jobs_match_expected_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_branch_jobs_fail_on_conflicting_listing(spark, job):
    # The odd tables hold a listing with one branch at two different commits.
    with pytest.raises(PySparkException, match="different values"):
        job(spark, data_dir("odd")).collect()


def test_listing_with_conflicting_values_fails(spark):
    rows = [(1, "a", "x", False), (1, "a", "y", False)]
    listings = spark.createDataFrame(rows, "v long, k string, sha string, p boolean")
    with pytest.raises(PySparkException):
        K.snapshot_changes(listings, "v", ["k"], ["sha", "p"]).collect()


def test_returning_key_opens_new_version(spark):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "a", "x"), (3, "a", "x")]
    listings = spark.createDataFrame(rows, "v long, k string, sha string")
    hist = {(r.k, r.valid_from, r.valid_to) for r in K.snapshot_history(listings, "v", ["k"], ["sha"]).collect()}
    assert hist == {("a", 1, 2), ("b", 2, 3), ("a", 3, None)}
