"""Plain Python versions of jobs over raw API pages, to compare the Spark jobs with."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import duckdb

UTC = dt.timezone.utc


def rows(root: str, table: str) -> list[dict]:
    found = duckdb.connect()
    found.execute("SET TimeZone = 'UTC'")
    relation = found.sql(f"SELECT * FROM '{root}/{table}.parquet'")
    return [dict(zip(relation.columns, r, strict=True)) for r in relation.fetchall()]


def parsed(body: str):
    """The JSON value, or None if it is broken."""
    try:
        return json.loads(body)
    except ValueError:
        return None


def compact(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def instant(value):
    """Epoch seconds or ISO text as UTC time, None if it is neither."""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return dt.datetime.fromtimestamp(value, UTC)
    if not isinstance(value, str):
        return None
    if re.fullmatch(r"\d+(\.\d+)?", value):
        return dt.datetime.fromtimestamp(float(value), UTC)
    try:
        time = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    except ValueError:
        return None
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def at(value, path):
    for part in path.split("."):
        value = value.get(part) if isinstance(value, dict) else None
    return value


def elements(source, table, body):
    found = {"github": lambda: body, "stripe": lambda: body["data"], "zendesk": lambda: body[table]}.get(source, lambda: body["results"])
    return found() if body is not None else []


def object_tables(root):
    """The winning record of every key: {(source, table, id): (destination, sequence, page, record)}."""
    tables = {(t["source"], t["table_name"]): t for t in rows(root, "connector_tables") if t["ingestion_type"] in (None, "cdc", "cdc_with_deletes")}
    best = {}
    for page in rows(root, "object_pages"):
        table = tables.get((page["source"], page["table_name"]))
        if page["status_code"] != 200 or not table:
            continue
        for position, record in enumerate(elements(page["source"], page["table_name"], parsed(page["body"]))):
            key = compact(record.get(table["primary_keys"][0])) if isinstance(record, dict) else None
            if not key:
                continue
            sequence = instant(at(record, table["cursor_field"]))
            order = (sequence is not None, sequence, page["fetched_at"], page["page_id"], position)
            name = (page["source"], page["table_name"], key)
            if name not in best or order > best[name][0]:
                best[name] = (order, (table["destination"] or page["table_name"], sequence, page["page_id"], record))
    return {name: value for name, (_, value) in best.items()}


def snapshot_tables(root):
    """The fields of every record in complete listings: {(source, table, parent, id): fields}."""
    tables = {(t["source"], t["table_name"]) for t in rows(root, "connector_tables") if t["ingestion_type"] == "snapshot"}
    latest = {}
    for page in sorted(rows(root, "object_pages"), key=lambda p: (p["fetched_at"], p["page_id"])):
        if page["status_code"] == 200 and (page["source"], page["table_name"]) in tables and parsed(page["body"]) is not None:
            latest[page["source"], page["table_name"], page["request"]] = page
    series, details, out = defaultdict(dict), [], {}
    for (source, table, request), page in latest.items():
        if re.match(r"/orgs/[^/]+/teams/", request):
            details.append((source, table, page))
            continue
        number = re.search(r"[?&]page=(\d+)", request)
        series[source, table, re.sub(r"([?&])page=\d+(&|$)", r"\1", request)][int(number[1]) if number else None] = page

    def add(source, table, page, override=False):
        body = parsed(page["body"])
        parent = re.search(r"^/repos/([^/]+/[^/?]+)|^/orgs/([^/?]+)|[?&]cohort=([^&]*)", page["request"])
        parent = next((x for x in parent.groups() if x), "") if parent else ""
        if isinstance(body, dict):
            body = body.get("cohorts") or body.get("results") or [body]
        for record in body:
            key = compact(record.get("id") or record.get("$distinct_id")) if isinstance(record, dict) else None
            if key:
                fields = {k: compact(v) for k, v in record.items()}
                name = (source, table, parent, key)
                if not override:
                    out[name] = fields
                elif name in out:
                    out[name] = out[name] | fields

    for (source, table, _), pages in series.items():
        if None in pages:
            add(source, table, pages[None])
            continue
        number, found = (0 if source == "mixpanel" else 1), []
        while number in pages:
            page, body = pages[number], parsed(pages[number]["body"])
            found.append(page)
            if (number + 1) * body["page_size"] >= body["total"] if source == "mixpanel" else 'rel="next"' not in (page["link_header"] or ""):
                for page in found:
                    add(source, table, page)
                break
            number += 1
    for detail in details:
        add(*detail, override=True)
    return out


def append_tables(root):
    """The page and fields of every commit and review as first read."""
    out = {}
    for page in sorted(rows(root, "object_pages"), key=lambda p: (p["fetched_at"], p["page_id"])):
        table, commit = page["table_name"], page["table_name"] == "commits"
        if page["source"] != "github" or table not in ("commits", "reviews") or page["status_code"] != 200:
            continue
        for r in parsed(page["body"]) or []:
            key = compact(r.get("sha" if commit else "id")) if isinstance(r, dict) else None
            if key and (table, key) not in out:
                owner, name = page["request"].split("/")[2:4]
                number = re.search(r"/pulls/(\d+)/reviews", page["request"])
                out[table, key] = (owner, name, int(number[1]) if number else None, at(r, "author.login" if commit else "user.login"),
                                   at(r, "commit.message") if commit else r.get("body"),
                                   instant(at(r, "commit.author.date") if commit else r.get("submitted_at")), None if commit else r.get("state"), page["page_id"])
    return out


def crm_runs(root):
    """Counts of every daily run, by applying one day after the other."""
    days, state, live = defaultdict(list), {}, Counter()
    for table, cursor, gone in (("crm_changes", "updated_at", False), ("crm_archive", "archived_at", True)):
        for r in rows(root, table):
            time = instant(r[cursor])
            days[r["fetched_at"].date()].append((r["object_type"], r["id"], (time is not None, time or dt.datetime.min.replace(tzinfo=UTC), gone)))
    out = []
    for day in sorted(days):
        before, counts = dict(state), defaultdict(Counter)
        for kind, key, order in days[day]:
            counts[kind]["deletes" if order[2] else "changes"] += 1
            state[kind, key] = max(state.get((kind, key), order), order)
        for kind, key in {(k, i) for k, i, _ in days[day]}:
            old, new = before.get((kind, key)), state[kind, key]
            was, lives = old is not None and not old[2], not new[2]
            counts[kind]["inserted"] += lives and not was
            counts[kind]["deleted"] += was and not lives
            counts[kind]["updated"] += was and lives and new[:2] > old[:2]
        for kind, c in counts.items():
            live[kind] += c["inserted"] - c["deleted"]
            out.append((day, kind, c["changes"], c["deletes"], c["inserted"], c["updated"], c["deleted"], live[kind]))
    return out


def page_repeats(root):
    """Counts of fetched and repeated pages, records and those in several versions, by reading page after page."""
    requests, versions, out = set(), defaultdict(set), {}
    pages = sorted((p for p in rows(root, "landed_pages") if p["status_code"] == 200), key=lambda p: (p["fetched_at"], p["page_id"]))
    for page in pages:
        table = (page["source"], page["table_name"])
        own = out.setdefault((*table, page["fetched_at"].date()), [0, 0, set()])
        own[0] += 1
        own[1] += (*table, page["request"]) in requests
        requests.add((*table, page["request"]))
        body = parsed(page["body"])
        for r in (body.get("data") if isinstance(body, dict) else body) or []:
            if isinstance(r, dict) and compact(r.get("id")):
                own[2].add(compact(r["id"]))
                versions[(*table, compact(r["id"]))].add((page["fetched_at"].date(), json.dumps(r, sort_keys=True)))
    return {(*k, n, again, len(ids), sum(len({v for day, v in versions[(*k[:2], i)] if day <= k[2]}) > 1 for i in ids))
            for k, (n, again, ids) in out.items()}


class Rejected(Exception):
    """A record that breaks its schema."""


def typed(value, kind):
    """A JSON value by the coercion rules of declared schemas; ``kind`` is a Spark type."""
    name = kind.typeName()
    if value is None:
        return None
    if name == "struct":
        if not isinstance(value, dict) or not value or any(value.get(f.name) is None and not f.nullable for f in kind):
            raise Rejected
        return tuple(typed(value.get(f.name), f.dataType) for f in kind)
    if name == "array":
        return [typed(x, kind.elementType) for x in (value if isinstance(value, list) else [value])]
    if name == "map":
        if not isinstance(value, dict):
            raise Rejected
        return {k: typed(v, kind.valueType) for k, v in value.items()}
    if name == "boolean":
        return value.lower() not in ("false", "f", "no", "n", "0", "") if isinstance(value, str) else bool(value)
    if name == "string":
        return compact(value)
    try:
        return int(value) if isinstance(value, (int, float)) else int(float(value)) if "." in value else int(value)
    except (ValueError, TypeError):
        raise Rejected from None


def issue_records(root, schema):
    """Typed issue records by page and position, and the places of those rejected."""
    good, bad = {}, set()
    for page in rows(root, "landed_pages"):
        if (page["source"], page["table_name"], page["status_code"]) == ("github", "issues", 200):
            for position, record in enumerate(parsed(page["body"]) or []):
                try:
                    if record is None:
                        raise Rejected
                    good[page["page_id"], position] = (*page["request"].split("?")[0].split("/")[2:4], typed(record, schema))
                except Rejected:
                    bad.add((page["page_id"], position))
    return good, bad


def branch_versions(root):
    """Branch history by applying one listing after the other; a listing that contradicts itself is skipped."""
    listings = defaultdict(lambda: defaultdict(set))
    for r in rows(root, "branch_snapshots"):
        listings[r["snapshot_id"]][r["repository_owner"], r["repository_name"], r["name"]].add(
            (r["commit_sha"], r["protected"], json.dumps(r["protection"], sort_keys=True)))
    now, out = {}, []
    for number in sorted(listings):
        listing = listings[number]
        if any(len(values) > 1 for values in listing.values()):
            continue
        listing = {key: next(iter(values)) for key, values in listing.items()}
        for key in [k for k, (values, _) in now.items() if listing.get(k) != values]:
            values, since = now.pop(key)
            out.append((*key, *values[:2], since, number, False))
        now |= {key: (values, number) for key, values in listing.items() if key not in now}
    return out + [(*key, *values[:2], since, None, True) for key, (values, since) in now.items()]


def with_parameter(request, name, value):
    if re.search(rf"[?&]{name}=", request):
        return re.sub(rf"([?&]{name}=)[^&]*", lambda m: m[1] + value, request)
    return f"{request}{'&' if '?' in request else '?'}{name}={value}"


def read_chains(root):
    """Reads by following one page after the other: {(source, table, first request, pages, missing request)}."""
    latest = {}
    for page in sorted(rows(root, "object_pages"), key=lambda p: (p["fetched_at"], p["page_id"])):
        if page["status_code"] == 200 and parsed(page["body"]) is not None:
            latest[page["source"], page["table_name"], page["request"]] = page
    named = {}
    for key, page in latest.items():
        body, request, found = parsed(page["body"]), page["request"], None
        if key[0] == "github":
            link = re.search(r'<([^>]*)>\s*;\s*rel="next"', page["link_header"] or "")
            found = re.sub(r"^\w+://[^/]+(/api(?=/))?", "", link[1]) if link else None
        elif key[0] == "zendesk" and body.get("end_of_stream") is not True and body.get("next_page"):
            found = re.sub(r"^\w+://[^/]+", "", body["next_page"])
        elif key[0] == "stripe" and body.get("has_more") is True:
            found = with_parameter(request, "starting_after", [r for r in body["data"] if isinstance(r, dict)][-1]["id"])
        elif key[0] == "hubspot" and at(body, "paging.next.after"):
            found = with_parameter(request, "after", at(body, "paging.next.after"))
        elif key[0] == "mixpanel" and isinstance(body, dict) and "total" in body and (body["page"] + 1) * body["page_size"] < body["total"]:
            found = with_parameter(request, "page", str(body["page"] + 1))
        named[key] = found and (*key[:2], found)
    out = set()
    for start in latest.keys() - set(named.values()):
        seen, now = {start}, named[start]
        while now in latest and now not in seen:
            seen.add(now)
            now = named[now]
        out.add((*start, len(seen), now and now[2]))
    return out


def latest(root, tables):
    """The last version read of every record of some tables: {(table, id): (request, record)}."""
    pages = [p for t in ("landed_pages", "object_pages") for p in rows(root, t)
             if (p["source"], p["table_name"]) in tables and p["status_code"] == 200]
    return {(p["table_name"], compact(r["id"])): (p["request"], r) for p in sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"]))
            for r in elements(p["source"], p["table_name"], parsed(p["body"])) if isinstance(r, dict) and compact(r.get("id"))}


def amount(value):
    try:
        return int(float(value)) if not isinstance(value, bool) else 0
    except (TypeError, ValueError):
        return 0


def ledger(root):
    found = latest(root, {("stripe", t) for t in ("charges", "refunds", "balance_transactions")})
    expected, booked = Counter(), Counter()
    for (table, key), (_, r) in found.items():
        currency = r["currency"] and r["currency"].lower()
        if table == "balance_transactions" and r["type"] in ("charge", "refund") and r.get("source") is not None:
            booked[r["source"], currency] += amount(r["amount"])
        elif table != "balance_transactions" and r.get("status") == "succeeded":
            expected[key, currency] += amount(r.get("amount")) * (-1 if table == "refunds" else 1)
    out = set()
    for key in expected.keys() | booked.keys():
        a, b = expected.get(key), booked.get(key)
        out.add((*key, a, b, "not_booked" if b is None else "unexpected" if a is None else "matched" if a == b else "amount_differs"))
    return out


def review_times(root):
    path, created, given = r"/repos/([^/]+)/([^/]+)/pulls/(\d+)", {}, defaultdict(list)
    for p in rows(root, "landed_pages"):
        if (p["table_name"], p["status_code"]) == ("issues", 200):
            for r in parsed(p["body"]) or []:
                found = isinstance(r, dict) and re.search(path + "$", at(r, "pull_request.url") or "")
                if found:
                    created.setdefault(found.groups(), set()).add(instant(r.get("created_at")))
    for request, r in latest(root, {("github", "reviews")}).values():
        if r.get("submitted_at"):
            given[re.search(path + "/reviews", request).groups()].append((instant(r["submitted_at"]), r.get("state")))
    out = set()
    for key, times in created.items():
        start, reviews = min((t for t in times if t), default=None), given[key]
        first = min((t for t, _ in reviews), default=None)
        out.add((*key[:2], int(key[2]), start, len(reviews), first, min((t for t, state in reviews if state == "APPROVED"), default=None),
                 (first - start) // dt.timedelta(seconds=1) if first and start else None))
    return out


def missing_references(root, ticket_references):
    landed = {(table, key) for table, key in latest(root, {("zendesk", t) for t in ticket_references.values()})}
    crm, referring = rows(root, "crm_changes"), defaultdict(set)
    landed |= {(f"crm.{r['object_type']}", r["id"]) for r in crm}
    for r in rows(root, "ticket_feed"):
        for column, table in ticket_references.items():
            if r[column] is not None and (table, str(r[column])) not in landed:
                referring[f"tickets.{column}", str(r[column])].add(r["id"])
    for r in crm:
        for kind, ids in (parsed(r["associations"] or "") or {}).items():
            for x in (ids or {}).get("results", []) if isinstance(ids, dict) else ids or []:
                key = compact(x.get("id") if isinstance(x, dict) else x)
                if key and (f"crm.{kind}", key) not in landed:
                    referring[f"{r['object_type']}.{kind}", key].add(r["id"])
    return {(*key, len(records)) for key, records in referring.items()}
