"""Code-hosting tables from raw API pages.

Issue pages are JSON arrays of issues (pull requests included) fetched per
repository; the repository is in the request path.  Fields arrive loosely
typed: ids and counts as text, ``locked`` as "no" or 0, ``updated_at`` with a
space instead of 'T', due dates in four layouts.  Records are typed with the
lenient coercions and merged per id on ``updated_at``; ties go to the latest
page fetch, then the greatest page id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.connectors import objects as O
from tidemark.functions import coerce as C
from tidemark.functions import json as J
from tidemark.functions import records as R
from tidemark.operators import changes as K
from tidemark.plans.publish import write_table
from tidemark.session import fresh_folder
from tidemark.sources import pages as S
from tidemark.sqlcheck import jbool, jlong, jtext, jtextmap, jts, page_records, text_date
from tidemark.tables import read_table

# Fields of the current-state issues table.
ISSUE_COLUMNS = ["id", "number", "repository_owner", "repository_name", "title", "state", "updated_at",
                 "closed_at", "comments", "user_login", "label_names", "is_pull_request"]
# Look-back applied to the code-hosting cursor, in seconds.
LOOKBACK_SECONDS = 300


def typed_issues(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Issue records as typed columns (all, or those named), with page identity kept for tie-breaks."""
    rec = F.col("rec")
    owner, repo = S.repository_of(F.col("request"))
    labels = J.as_elements(J.field(rec, "labels"))
    typed = {
        "id": C.long_value(J.field(rec, "id")),
        "number": C.long_value(J.field(rec, "number")),
        "repository_owner": owner, "repository_name": repo,
        "title": C.text_value(J.field(rec, "title")),
        "state": C.text_value(J.field(rec, "state")),
        "updated_at": C.timestamp_value(J.field(rec, "updated_at")),
        "closed_at": C.timestamp_value(J.field(rec, "closed_at")),
        "comments": C.long_value(J.field(rec, "comments")),
        "user_login": C.text_value(J.field(rec, "user", "login")),
        "label_names": F.transform(labels, lambda e: C.text_value(J.field(e, "name"))),
        "is_pull_request": ~J.is_null(J.field(rec, "pull_request")),
    }
    return records.select(*[typed[name].alias(name) for name in columns or typed], "fetched_at", "page_id", "position")


def current_issues(pages: DataFrame) -> DataFrame:
    """One row per issue id: the greatest ``updated_at``, then the latest fetch, then the greatest page."""
    issues = typed_issues(S.issue_records(pages))
    state = K.latest_per_key(issues, ["id"], ["updated_at", "fetched_at", "page_id", "position"])
    return state.select(*ISSUE_COLUMNS)


def github_issues_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Repository issues and pull requests from raw pages into a current-state table keyed by id."""
    return write_table(spark, current_issues(read_table(spark, root, "landed_pages")), "issues")


def repository_issue_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open issues, closed issues and pull requests per repository, from the current issue state."""
    cur = current_issues(read_table(spark, root, "landed_pages"))
    issue = ~F.col("is_pull_request")
    return cur.groupBy("repository_owner", "repository_name").agg(
        F.count_if(issue & (F.col("state") == "open")).alias("open_issues"),
        F.count_if(issue & (F.col("state") == "closed")).alias("closed_issues"),
        F.count_if(F.col("is_pull_request")).alias("pull_requests"))


def _coerced(spark: SparkSession, root: str, **cols) -> DataFrame:
    recs = S.issue_records(read_table(spark, root, "landed_pages"))
    rec = F.col("rec")
    return recs.select("page_id", "position", C.long_value(J.field(rec, "id")).alias("id"),
                       *[fn(rec).alias(name) for name, fn in cols.items()])


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    """Milestone due dates in several layouts, as dates; only records whose milestone is an object."""
    recs = S.issue_records(read_table(spark, root, "landed_pages"))
    rec = F.col("rec")
    milestone = J.field(rec, "milestone")
    return recs.where(J.is_object(milestone)).select(
        "page_id", "position", C.long_value(J.field(rec, "id")).alias("id"),
        C.date_value(J.field(milestone, "due_on")).alias("due_on"))


def coerce_maps(spark: SparkSession, root: str) -> DataFrame:
    """Reaction counts, a JSON object, as map<string,bigint>."""
    return _coerced(spark, root, reactions=lambda r: C.long_map_value(J.field(r, "reactions")))


# Fields kept from each label object, with their coercions.
LABEL_FIELDS = {"id": C.long_value, "name": C.text_value}


def coerce_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Label lists as array<struct<id, name>>, a lone label object wrapped."""
    return _coerced(spark, root, labels=lambda r: C.struct_array_value(J.field(r, "labels"), LABEL_FIELDS))


# ---------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_ISSUE = page_records("github", "issues")

_TYPED_ISSUES = f"""
SELECT {jlong("json_extract(r, '$.id')")} AS id, {jlong("json_extract(r, '$.number')")} AS number,
       regexp_extract(request, '^/repos/([^/]+)/([^/?]+)/issues', 1) AS repository_owner,
       regexp_extract(request, '^/repos/([^/]+)/([^/?]+)/issues', 2) AS repository_name,
       {jtext("json_extract(r, '$.title')")} AS title, {jtext("json_extract(r, '$.state')")} AS state,
       {jts("json_extract(r, '$.updated_at')")} AS updated_at, {jts("json_extract(r, '$.closed_at')")} AS closed_at,
       {jlong("json_extract(r, '$.comments')")} AS comments, {jtext("json_extract(r, '$.user.login')")} AS user_login,
       CASE WHEN json_type(json_extract(r, '$.labels')) = 'ARRAY' THEN
            list_transform(CAST(json_extract(r, '$.labels') AS JSON[]),
                           lambda e: {jtext("json_extract(e, '$.name')")}) END AS label_names,
       coalesce(json_type(json_extract(r, '$.pull_request')) <> 'NULL', false) AS is_pull_request,
       fetched_at, page_id, position
FROM ({_ISSUE})
"""

CURRENT_ISSUES_SQL = f"""
SELECT {", ".join(ISSUE_COLUMNS)} FROM ({_TYPED_ISSUES})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        fetched_at DESC NULLS LAST, page_id DESC, position DESC) = 1
"""

ISSUE_COUNTS_SQL = f"""
SELECT repository_owner, repository_name,
       count(*) FILTER (WHERE NOT is_pull_request AND state = 'open') AS open_issues,
       count(*) FILTER (WHERE NOT is_pull_request AND state = 'closed') AS closed_issues,
       count(*) FILTER (WHERE is_pull_request) AS pull_requests
FROM ({CURRENT_ISSUES_SQL}) GROUP BY repository_owner, repository_name
"""

DUE_DATES_SQL = f"""
SELECT page_id, position, {jlong("json_extract(r, '$.id')")} AS id,
       CASE WHEN json_type(json_extract(r, '$.milestone.due_on')) = 'VARCHAR'
            THEN {text_date("json_extract_string(r, '$.milestone.due_on')")} END AS due_on
FROM ({_ISSUE}) WHERE json_type(json_extract(r, '$.milestone')) = 'OBJECT'
"""

REACTION_MAPS_SQL = f"""
SELECT page_id, position, {jlong("json_extract(r, '$.id')")} AS id,
       CASE WHEN json_type(json_extract(r, '$.reactions')) = 'OBJECT' THEN
            map_from_entries(list_transform(map_entries(CAST(json_extract(r, '$.reactions') AS MAP(VARCHAR, JSON))),
                lambda e: struct_pack(key := e.key, value := {jlong("e.value")})))
       END AS reactions
FROM ({_ISSUE})
"""

LABEL_ARRAYS_SQL = f"""
SELECT page_id, position, {jlong("json_extract(r, '$.id')")} AS id,
       list_transform(
         CASE WHEN json_type(json_extract(r, '$.labels')) = 'ARRAY' THEN CAST(json_extract(r, '$.labels') AS JSON[])
              WHEN json_type(json_extract(r, '$.labels')) = 'OBJECT' THEN [json_extract(r, '$.labels')] END,
         lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN
             struct_pack(id := {jlong("json_extract(e, '$.id')")}, name := {jtext("json_extract(e, '$.name')")}) END)
       AS labels
FROM ({_ISSUE})
"""


# ------------------------------------------------------------------ branches
# Full daily listings of branches, applied as snapshots.  read_ms and taken_at
# change on every listing and never count as a change.

BRANCH_KEYS = ["repository_owner", "repository_name", "name"]
BRANCH_TRACKED = ["commit_sha", "protected", "protection"]


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "branch_snapshots").select("snapshot_id", *BRANCH_KEYS, *BRANCH_TRACKED)


def branch_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes of branches between consecutive full listings."""
    diff = K.snapshot_changes(_listings(spark, root), "snapshot_id", BRANCH_KEYS, BRANCH_TRACKED)
    return diff.select("snapshot_id", *BRANCH_KEYS, "change")


def branch_history(spark: SparkSession, root: str) -> DataFrame:
    """Version history (SCD type 2) of branches across successive listings."""
    hist = K.snapshot_history(_listings(spark, root), "snapshot_id", BRANCH_KEYS, BRANCH_TRACKED)
    out = hist.select(*BRANCH_KEYS, "commit_sha", "protected", "valid_from", "valid_to", "is_current")
    return write_table(spark, out, "branch_history")


def branch_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current branches after the last listing, with the listing since which each is unchanged."""
    cur = K.snapshot_current(_listings(spark, root), "snapshot_id", BRANCH_KEYS, BRANCH_TRACKED)
    out = cur.select(*BRANCH_KEYS, "commit_sha", "protected", F.col("since").alias("since_snapshot"))
    return write_table(spark, out, "branches")


_BRANCH_EVENTS = """
WITH d AS (SELECT DISTINCT snapshot_id, repository_owner, repository_name, name, commit_sha, protected,
                  to_json(protection) AS prot FROM branch_snapshots),
l AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev
      FROM (SELECT DISTINCT snapshot_id FROM branch_snapshots)),
cur AS (SELECT d.*, l.prev FROM d JOIN l USING (snapshot_id)),
ups AS (SELECT c.snapshot_id, c.repository_owner, c.repository_name, c.name, c.commit_sha, c.protected,
               CASE WHEN o.name IS NULL THEN 'insert'
                    WHEN c.commit_sha IS DISTINCT FROM o.commit_sha OR c.protected IS DISTINCT FROM o.protected
                      OR c.prot IS DISTINCT FROM o.prot THEN 'update' END AS change
        FROM cur c LEFT JOIN d o ON o.snapshot_id = c.prev AND o.repository_owner = c.repository_owner
             AND o.repository_name = c.repository_name AND o.name = c.name),
dels AS (SELECT l.snapshot_id, o.repository_owner, o.repository_name, o.name, NULL AS commit_sha,
                NULL AS protected, 'delete' AS change
         FROM l JOIN d o ON o.snapshot_id = l.prev
         WHERE NOT EXISTS (SELECT 1 FROM d c WHERE c.snapshot_id = l.snapshot_id
               AND c.repository_owner = o.repository_owner AND c.repository_name = o.repository_name
               AND c.name = o.name))
SELECT * FROM ups WHERE change IS NOT NULL UNION ALL SELECT * FROM dels
"""

BRANCH_DIFF_SQL = f"SELECT snapshot_id, repository_owner, repository_name, name, change FROM ({_BRANCH_EVENTS})"

BRANCH_HISTORY_SQL = f"""
WITH e AS (SELECT *, lead(snapshot_id) OVER (PARTITION BY repository_owner, repository_name, name
                                             ORDER BY snapshot_id) AS nxt FROM ({_BRANCH_EVENTS}))
SELECT repository_owner, repository_name, name, commit_sha, protected, snapshot_id AS valid_from,
       nxt AS valid_to, nxt IS NULL AS is_current
FROM e WHERE change <> 'delete'
"""

BRANCH_CURRENT_SQL = f"""
SELECT repository_owner, repository_name, name, commit_sha, protected, valid_from AS since_snapshot
FROM ({BRANCH_HISTORY_SQL}) WHERE is_current
"""


# ------------------------------------------------ pull requests, repositories, accounts

def github_pull_requests(spark: SparkSession, root: str, since: str | None = None,
                         lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Current pull requests per id, read by update time from ``since`` less the look-back.

    ``base`` and ``head`` are text maps.
    """
    rec, raw = F.col("rec"), F.col("raw")
    owner, repo = S.repository_of(F.col("request"))
    typed = S.object_elements(read_table(spark, root, "object_pages"), "github", "pull_requests").where(S.has_id(rec)).select(
        C.long_value(J.field(rec, "id")).alias("id"), C.long_value(J.field(rec, "number")).alias("number"),
        owner.alias("repository_owner"), repo.alias("repository_name"),
        *(C.text_value(J.field(rec, c)).alias(c) for c in ["title", "body", "state"]),
        C.boolean_value(J.field(rec, "draft")).alias("draft"),
        *(C.timestamp_value(J.field(rec, c)).alias(c) for c in ["created_at", "updated_at", "closed_at", "merged_at"]),
        C.text_value(J.field(rec, "user", "login")).alias("user_login"),
        *(C.ordered_text_map(rec, raw, c).alias(c) for c in ["base", "head"]), "fetched_at", "page_id", "position")
    if since is not None:
        bound = F.lit(since).try_cast("timestamp") - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS")
        typed = typed.where(F.col("updated_at") >= bound)
    state = K.latest_per_key(typed, ["id"], ["updated_at", "fetched_at", "page_id", "position"])
    return write_table(spark, state.drop("fetched_at", "page_id", "position"), "pull_requests")


REPOSITORY = r"^/repos/([^/]+)/([^/?]+)"
ACCOUNT = "struct<login:string,id:bigint,node_id:string,type:string,site_admin:boolean>"
#: The fields of an issue record; those marked NOT NULL must be there.
ISSUE_SCHEMA = f"""
    id bigint NOT NULL, node_id string, number bigint NOT NULL, title string, body string, state string, locked boolean, comments bigint,
    created_at string, updated_at string, closed_at string, author_association string, url string, html_url string, labels_url string,
    comments_url string, events_url string, timeline_url string, state_reason string, user {ACCOUNT}, assignee {ACCOUNT},
    assignees array<{ACCOUNT}>,
    labels array<struct<id:bigint,node_id:string,name:string,color:string,description:string,default:boolean>>,
    milestone struct<id:bigint,number:bigint,title:string,description:string,state:string,created_at:string,updated_at:string,due_on:string>,
    pull_request map<string,string>, reactions map<string,string>"""


def issue_records_typed(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Issue records typed by their full nested schema, repeats kept.

    Records that break the schema go to the quarantine table with the path and
    reason of their first violation, and so do pages that can't be read.
    """
    pages = read_table(spark, root, "landed_pages")
    owner, name = S.repository_of(F.col("request"))
    schema = T.StructType.fromDDL(ISSUE_SCHEMA)
    value, problem = R.typed_record(F.col("rec"), schema)
    path = quarantine or fresh_folder(spark, "tables/issue_records")
    checked = S.issue_elements_apart(pages).select(
        "page_id", "position", owner.alias("repository_owner"), name.alias("repository_name"), "text", value.alias("record"),
        F.when(F.col("position").isNull(), F.lit("page: not readable")).when(F.col("rec").isNull(), F.lit("record: not readable"))
        .otherwise(problem).alias("reason"))
    checked = checked.withColumn("accepted", F.col("reason").isNull())
    # One pass over the pages writes both tables.
    checked.withColumn("record", F.when(F.col("accepted"), F.col("record"))).withColumn("text", F.when(~F.col("accepted"), F.col("text"))) \
        .write.mode("append").partitionBy("accepted").parquet(path)
    landed = spark.read.schema(checked.schema).parquet(path).where("accepted")
    first, rest = ["id", "node_id", "number"], [f.name for f in schema if f.name not in ("id", "node_id", "number")]
    return landed.select("page_id", "position", *(F.col("record")[c].alias(c) for c in first), "repository_owner", "repository_name",
                         *(F.col("record")[c].alias(c) for c in rest))


def branch_versions(listings: DataFrame) -> DataFrame:
    """Version history of branches over all listings that don't contradict themselves."""
    accepted, _ = K.consistent_listings(listings, "snapshot_id", BRANCH_KEYS, BRANCH_TRACKED)
    return K.snapshot_history(accepted, "snapshot_id", BRANCH_KEYS, BRANCH_TRACKED)


def github_repositories(spark: SparkSession, root: str, owner: str | None = None, org: str | None = None) -> DataFrame:
    """Repositories of every organization by its latest complete listing, or those of one ``owner`` or ``org``."""
    if owner is not None and org is not None:
        raise ValueError("give exactly one of owner or org")
    found = O.listed_fields(spark, root, "github", ["repositories"], """
        id bigint, name string, full_name string, owner struct<login:string,id:bigint,type:string>, private boolean, default_branch string,
        language string, topics array<string>, stargazers_count bigint, created_at timestamp, updated_at timestamp""")
    found = found.select(F.col("parent").alias("organization"), F.col("owner.login").alias("repository_owner"),
                         F.col("name").alias("repository_name"), *found.columns[3:])
    chosen = F.col("organization") == org if org else F.col("repository_owner") == owner if owner else F.lit(True)
    return write_table(spark, found.where(chosen), "repositories")


def github_repo_members(spark: SparkSession, root: str) -> DataFrame:
    """Assignees and collaborators of every repository, collaborators with their permissions."""
    found = O.listed_fields(spark, root, "github", ["assignees", "collaborators"], """
        id bigint, login string, type string, site_admin boolean, permissions struct<admin:boolean,push:boolean,pull:boolean>""")
    place = F.split("parent", "/")
    return write_table(spark, found.select(F.col("table_name").alias("role"), place[0].alias("repository_owner"), place[1].alias("repository_name"),
                                           *found.columns[3:]), "repository_members")


def github_teams(spark: SparkSession, root: str) -> DataFrame:
    """Teams of every organization, with what their detail pages add to the listing."""
    found = O.listed_fields(spark, root, "github", ["teams"], """
        id bigint, slug string, name string, privacy string, description string, members_count bigint""")
    return write_table(spark, found.select(F.col("parent").alias("organization_login"), *found.columns[3:]), "teams")


def github_issue_comments(spark: SparkSession, root: str) -> DataFrame:
    """Current comments on the issues of every repository."""
    found = O.typed_objects(spark, root, "github", ["comments"], f"""
        id bigint NOT NULL, issue_url string, user {ACCOUNT}, body string, author_association string, created_at string, updated_at string""")
    return write_table(spark, found.select(
        F.regexp_extract("request", REPOSITORY, 1).alias("repository_owner"), F.regexp_extract("request", REPOSITORY, 2).alias("repository_name"),
        C.text_to_long(F.regexp_extract("issue_url", r"/issues/(\d+)$", 1)).alias("issue_number"), "id", "user", "body", "author_association",
        *(C.iso_to_timestamp(F.col(c)).alias(c) for c in ("created_at", "updated_at"))), "issue_comments")


def _first_read(spark: SparkSession, root: str, table: str, columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """Appended records of one table with the text at some paths; those named ``*_at`` are times."""
    first = O.first_records(read_table(spark, root, "object_pages").where(F.col("table_name") == table))
    texts = {name: C.text_value(J.field(F.col("rec"), *path)) for name, path in columns.items()}
    return first.select("request", "record_id", F.regexp_extract("request", REPOSITORY, 1).alias("repository_owner"),
                        F.regexp_extract("request", REPOSITORY, 2).alias("repository_name"),
                        *((C.iso_to_timestamp(x) if name.endswith("_at") else x).alias(name) for name, x in texts.items()))


def github_commits(spark: SparkSession, root: str) -> DataFrame:
    """Every commit once, with its message, author and committer."""
    people = {f"{who}_{name}": ("commit", who, field) for who in ("author", "committer")
              for name, field in (("name", "name"), ("email", "email"), ("written_at", "date"))}
    logins = {f"{who}_login": (who, "login") for who in ("author", "committer")}
    found = _first_read(spark, root, "commits", {"message": ("commit", "message"), **people, **logins})
    return write_table(spark, found.drop("request").withColumnRenamed("record_id", "sha"), "commits")


def github_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every pull-request review once; pending ones have no time."""
    found = _first_read(spark, root, "reviews", {"state": ("state",), "user_login": ("user", "login"), "body": ("body",), "commit_id": ("commit_id",),
                                                 "submitted_at": ("submitted_at",)})
    number = C.text_to_long(F.regexp_extract("request", r"/pulls/(\d+)/reviews", 1))
    return write_table(spark, found.select(C.text_to_long(F.col("record_id")).alias("id"), number.alias("pull_number"), *found.columns[2:]), "reviews")


def github_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of the caller's organizations and the caller's own user, from the latest fetch of each request.

    Values that are not objects are skipped.
    """
    pages = read_table(spark, root, "object_pages").where(F.try_parse_json("body").isNotNull())

    def latest(table_name: str) -> DataFrame:
        return K.latest_per_key(S.ok_pages(pages, "github", table_name), ["request"], ["fetched_at", "page_id"])

    orgs = S.object_elements(latest("organizations"), "github", "organizations").select(
        F.lit("Organization").alias("account_type"), "rec", "fetched_at", "page_id", "position")
    users = latest("users").select(F.lit("User").alias("account_type"), F.try_parse_json("body").alias("rec"),
                                   "fetched_at", "page_id", F.lit(0).cast("bigint").alias("position"))
    rec = F.col("rec")
    typed = orgs.unionByName(users).where(S.has_id(rec)).select(
        "account_type", C.long_value(J.field(rec, "id")).alias("id"),
        *(C.text_value(J.field(rec, c)).alias(c) for c in ["login", "name", "company", "description"]),
        C.boolean_value(J.field(rec, "site_admin")).alias("site_admin"),
        C.long_value(J.field(rec, "followers")).alias("followers"), "fetched_at", "page_id", "position")
    state = K.latest_per_key(typed, ["account_type", "id"], ["fetched_at", "page_id", "position"])
    return write_table(spark, state.drop("fetched_at", "page_id", "position"), "accounts")


def _r(*keys: str) -> str:
    return f"json_extract(r, '$.{'.'.join(keys)}')"


PULL_REQUESTS_SQL = f"""
SELECT {jlong(_r("id"))} AS id, {jlong(_r("number"))} AS number,
       regexp_extract(request, '^/repos/([^/]+)/([^/?]+)/pulls', 1) AS repository_owner,
       regexp_extract(request, '^/repos/([^/]+)/([^/?]+)/pulls', 2) AS repository_name,
       {", ".join(f"{jtext(_r(c))} AS {c}" for c in ["title", "body", "state"])}, {jbool(_r("draft"))} AS draft,
       {", ".join(f"{jts(_r(c))} AS {c}" for c in ["created_at", "updated_at", "closed_at", "merged_at"])},
       {jtext(_r("user", "login"))} AS user_login, {jtextmap(_r("base"))} AS base, {jtextmap(_r("head"))} AS head
FROM ({page_records("github", "pull_requests", pages="object_pages")})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        fetched_at DESC NULLS LAST, page_id DESC, position DESC) = 1
"""
