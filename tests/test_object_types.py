"""Typed tables of object pages: made-up pages with one missing, one fetched twice and one that failed, and all given pages."""

import datetime as dt
import json

import pytest
from tests.helpers import data_dir
from tidemark.connectors import github, mixpanel

KINDS = ("page_id long, source string, table_name string, request string, fetched_at timestamp, status_code int, link_header string, body string")
NEXT = '<https://code.example.test/api/next>; rel="next"'


@pytest.fixture
def landed(spark, tmp_path):
    """Writes made-up pages, given as (source, table, request, body, link header), in the order in which they were fetched."""
    def write(pages):
        rows = [(k, source, table, request, dt.datetime(2025, 3, 1, 0, k), 429 if body is None else 200, link, json.dumps(body))
                for k, (source, table, request, body, link) in enumerate(pages)]
        spark.createDataFrame(rows, KINDS).write.parquet(str(tmp_path / "object_pages.parquet"))
        catalog = spark.read.parquet(f"{data_dir('sf0.001')}/connector_tables.parquet")
        catalog.write.parquet(str(tmp_path / "connector_tables.parquet"))
        return str(tmp_path)
    return write


def test_members_of_an_unfinished_read_replace_nothing(spark, landed):
    def page(cohort, number, total, *members):
        body = {"page": number, "page_size": 2, "total": total, "results": [{"$distinct_id": m, "$properties": {"$last_seen": "2025-03-01T10:00:00"}} for m in members]}
        return "mixpanel", "cohort_members", f"/query/engage?cohort={cohort}&page={number}", body, None

    root = landed([page(1, 0, 3, "a", "b"), page(1, 1, 3, "c"), page(1, 1, 3, "c"), page(2, 0, 5, "x", "y"), page(2, 2, 5, "z"),
                   ("mixpanel", "cohort_members", "/query/engage?cohort=2&page=1", None, None)])
    assert {(r.cohort_id, r.distinct_id, r.last_seen) for r in mixpanel.mixpanel_cohort_members(spark, root).collect()} == {
        (1, m, dt.datetime(2025, 3, 1, 10)) for m in "abc"}


def test_team_details_override_the_listing(spark, landed):
    team = {"id": 1, "slug": "a", "name": "A", "privacy": "closed"}
    root = landed([("github", "teams", "/orgs/o/teams?per_page=100&page=1", [team, team | {"id": 2, "slug": "b"}], None),
                   ("github", "teams", "/orgs/o/teams/a", team | {"name": "Amber", "members_count": 3}, None), ("github", "teams", "/orgs/o/teams/b", None, None),
                   ("github", "teams", "/orgs/p/teams?per_page=100&page=1", [team | {"id": 9}], NEXT)])
    assert {tuple(r) for r in github.github_teams(spark, root).collect()} == {
        ("o", 1, "a", "Amber", "closed", None, 3), ("o", 2, "b", "A", "closed", None, None)}


def test_reviews_and_commits_land_once(spark, landed):
    review = {"id": 5, "state": "APPROVED", "user": {"login": "ann"}, "submitted_at": "2025-03-01T00:00:00Z"}
    commit = {"sha": "f0", "commit": {"message": "m", "author": {"name": "Ann", "date": "2025-03-01T02:00:00+02:00"}}, "author": None}
    request = "/repos/o/r/pulls/7/reviews?per_page=100"
    root = landed([("github", "reviews", request, [review], None), ("github", "reviews", request, [review | {"state": "DISMISSED"}, {"id": 6}], None),
                   ("github", "commits", "/repos/o/r/commits?page=1", [commit, None], None), ("github", "commits", "/repos/o/r/commits?page=2", [commit], None)])
    assert {(r.id, r.pull_number, r.repository_name, r.state, r.submitted_at) for r in github.github_reviews(spark, root).collect()} == {
        (5, 7, "r", "APPROVED", dt.datetime(2025, 3, 1)), (6, 7, "r", None, None)}
    assert [(r.sha, r.message, r.author_name, r.author_login, r.author_written_at) for r in github.github_commits(spark, root).collect()] == [
        ("f0", "m", "Ann", None, dt.datetime(2025, 3, 1))]


def test_members_and_repositories(spark, landed):
    person = {"id": 3, "login": "ann", "type": "User", "site_admin": False}
    rights = {"admin": False, "push": True, "pull": True}
    repository = {"id": 8, "name": "r", "owner": {"login": "o", "id": 1, "type": "Organization"}, "topics": ["a", "b"], "private": True}
    root = landed([("github", "assignees", "/repos/o/r/assignees?page=1", [person], None), ("github", "assignees", "/repos/o/s/assignees?page=2", [person], None),
                   ("github", "collaborators", "/repos/o/r/collaborators?page=1", [person | {"permissions": rights}], None),
                   ("github", "repositories", "/orgs/o/repos?page=1", [repository], None), ("github", "repositories", "/orgs/o/repos?page=1", [repository], None)])
    members = {(r.role, r.repository_owner, r.repository_name, r.id, r.permissions and r.permissions.push) for r in github.github_repo_members(spark, root).collect()}
    assert members == {("assignees", "o", "r", 3, None), ("collaborators", "o", "r", 3, True)}
    assert [(r.id, r.organization, r.repository_owner, r.topics, r.private) for r in github.github_repositories(spark, root).collect()] == [
        (8, "o", "o", ["a", "b"], True)]
