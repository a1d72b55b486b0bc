import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import github as G
from tidemark.connectors import mixpanel as M
from tidemark.connectors import zendesk as Z


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pull_requests(spark, scale):
    root = data_dir(scale)
    assert_same(G.github_pull_requests(spark, root), G.PULL_REQUESTS_SQL, root)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_other_incremental(spark, scale):
    root = data_dir(scale)
    assert_same(Z.zendesk_other_incremental(spark, root), Z.OTHER_INCREMENTAL_SQL, root)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_engage_profiles(spark, scale):
    root = data_dir(scale)
    assert_same(M.mixpanel_engage_profiles(spark, root), M.ENGAGE_PROFILES_SQL, root)


def test_repositories_and_accounts(spark):
    root = data_dir("sf0.01")
    repos = G.github_repositories(spark, root).collect()
    assert repos and len({r.id for r in repos}) == len(repos)
    one = repos[0].repository_owner
    assert {r.repository_owner for r in G.github_repositories(spark, root, owner=one).collect()} == {one}
    with pytest.raises(ValueError):
        G.github_repositories(spark, root, owner="a", org="b")
    accounts = G.github_accounts(spark, root).collect()
    assert sorted((a.account_type, a.login) for a in accounts) == [
        ("Organization", "org-00-amber"), ("Organization", "org-00-basin"), ("Organization", "org-hub"), ("User", "dev-117")]


def test_profiles_without_a_good_time_are_kept(spark):
    found = M.mixpanel_engage_profiles(spark, data_dir("sf0.01"), since="2025-04-30")
    assert found.count() > 0 and found.where("last_seen is not null").count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_series_gaps(spark, scale):
    from tidemark.connectors import cloudwatch as W

    root = data_dir(scale)
    assert_same(W.metric_series_gaps(spark, root), W.SERIES_GAPS_SQL, root)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ticket_reopens(spark, scale):
    root = data_dir(scale)
    assert_same(Z.ticket_reopens(spark, root), Z.TICKET_REOPENS_SQL, root)
