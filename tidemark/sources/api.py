"""Reading paginated web APIs into landed pages with the Python Data Source API.

``spark.read.format("tidemark_pages")`` returns one row per fetched page, in
the shape of the landed-pages table, so every job over landed pages also runs
over a live read.  Parallelism comes from the start requests: each one (a
repository, a time slice, a parent object) is an input partition, and its
pages are followed inside the task, yielded page by page.

Paging styles (option ``style``):

* ``link``: follow the ``rel="next"`` URL of the ``Link`` header;
* ``starting_after``: while ``has_more`` is true, request again with the id
  of the last record of ``data`` as ``starting_after``.

A read that reaches a given ``max_pages`` before the last page fails instead of
returning a partial listing, which would make missing rows look deleted.
Throttled requests (429) back off and retry a bounded number of times.

Read as a stream, the source follows a time-filtered API incrementally by
half-open ranges (``template`` with ``{start}`` and ``{end}``, ``start``,
``step_seconds``), so a restarted query resumes at its stored offset.

Transports: ``https`` (the default; a bearer token from option ``token``) and
``recorded``, which serves responses recorded as JSON lines
(``{"url", "status", "link", "body"}``) from option ``recorded``.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

PAGE_SCHEMA = ("page_id bigint, source string, table_name string, request string, fetched_at timestamp, "
               "status_code int, link_header string, body string")
# Spacing of page ids between partitions: page_id = partition * PAGE_ID_STRIDE + page number.
PAGE_ID_STRIDE = 1_000_000


@dataclass
class Response:
    status: int
    link: str | None
    body: str


class HttpsTransport:
    """Reads over the network; the token goes to ``host`` only, whatever host a next link names."""

    def __init__(self, token: str | None, host: str, retries: int = 5, backoff_seconds: float = 1.0):
        self.token, self.host, self.retries, self.backoff = token, host, retries, backoff_seconds

    def headers(self, url: str) -> dict[str, str]:
        own = self.token and urllib.parse.urlsplit(url).netloc == self.host
        return {"Accept": "application/json"} | ({"Authorization": f"Bearer {self.token}"} if own else {})

    def get(self, url: str) -> Response:
        for attempt in range(self.retries + 1):
            request = urllib.request.Request(url, headers=self.headers(url))
            try:
                with urllib.request.urlopen(request, timeout=60) as resp:
                    return Response(resp.status, resp.headers.get("Link"), resp.read().decode("utf-8"))
            except urllib.error.HTTPError as err:
                if err.code == 429 and attempt < self.retries:
                    time.sleep(self.backoff * 2 ** attempt)
                    continue
                return Response(err.code, err.headers.get("Link"), err.read().decode("utf-8", "replace"))
        raise RuntimeError(f"gave up on {url}")


class RecordedTransport:
    def __init__(self, path: str):
        self.responses: dict[str, Response] = {}
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                if line.strip():
                    rec = json.loads(line)
                    self.responses[rec["url"]] = Response(rec["status"], rec.get("link"), rec["body"])

    def get(self, url: str) -> Response:
        if url not in self.responses:
            return Response(404, None, '{"message": "Not Found"}')
        return self.responses[url]


def next_from_link(link: str | None) -> str | None:
    """The URL of the rel="next" part of a Link header."""
    for part in (link or "").split(","):
        pieces = [p.strip() for p in part.split(";")]
        if len(pieces) >= 2 and 'rel="next"' in pieces[1:] and pieces[0].startswith("<"):
            return pieces[0][1:-1]
    return None


def next_after(url: str, body: str) -> str | None:
    """The next list request after a page with ``has_more``: starting after its last id."""
    try:
        page = json.loads(body)
    except ValueError:
        return None
    data = page.get("data") if isinstance(page, dict) else None
    if not (isinstance(page, dict) and page.get("has_more") is True and data):
        return None
    last = data[-1].get("id") if isinstance(data[-1], dict) else None
    if last is None:
        return None
    parts = urllib.parse.urlsplit(url)
    query = [(k, v) for k, v in urllib.parse.parse_qsl(parts.query) if k != "starting_after"]
    query.append(("starting_after", str(last)))
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def slice_starts(template: str, start: str, end: str, days: int = 7) -> list[str]:
    """Start requests for consecutive ``days``-day inclusive slices of [start, end], the last clipped.

    ``template`` holds ``{start}`` and ``{end}`` placeholders (ISO dates); one
    slice becomes one input partition, so a long range reads in parallel.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    while first <= last:
        stop = min(first + dt.timedelta(days=days - 1), last)
        out.append(template.format(start=first.isoformat(), end=stop.isoformat()))
        first = stop + dt.timedelta(days=1)
    return out


class StartPartition(InputPartition):
    def __init__(self, index: int, url: str):
        super().__init__(index)
        self.index, self.url = index, url


class PagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.starts = [u for u in options.get("starts", "").split("\n") if u.strip()]
        self.style = options.get("style", "link")
        self.max_pages = int(options.get("max_pages", "0"))

    def partitions(self):
        return [StartPartition(i, url.strip()) for i, url in enumerate(self.starts)]

    def _transport(self):
        if self.options.get("transport", "https") == "recorded":
            return RecordedTransport(self.options["recorded"])
        home = self.options.get("base_url") or next(iter(self.starts), "")
        return HttpsTransport(self.options.get("token"), urllib.parse.urlsplit(home).netloc)

    def read(self, partition: StartPartition):
        transport = self._transport()
        base = self.options.get("base_url", "")
        url, number, seen = partition.url, 0, set()
        while url is not None:
            number += 1
            if self.max_pages and number > self.max_pages:
                raise RuntimeError(f"more than {self.max_pages} pages after {partition.url}; refusing a partial read")
            full = url if "://" in url else base + url
            if full in seen:
                raise RuntimeError(f"paging after {partition.url} came back to {full}")
            seen.add(full)
            resp = transport.get(full)
            request = full[len(base):] if base and full.startswith(base) else full
            yield (partition.index * PAGE_ID_STRIDE + number, self.options.get("source"),
                   self.options.get("table"), request, dt.datetime.now(dt.timezone.utc), resp.status,
                   resp.link, resp.body)
            if resp.status != 200:
                raise RuntimeError(f"{full} answered {resp.status}")
            url = next_from_link(resp.link) if self.style == "link" else next_after(full, resp.body)


def _instant(text: str):
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _iso(value) -> str:
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


class SlicedPagesStreamReader(DataSourceStreamReader):
    """Incremental reads of a time-filtered API as half-open ranges [start, end).

    The offset is the end of the range read so far.  Each micro-batch splits
    its range into ``step_seconds`` slices, one partition per slice, and pages
    through each slice inside its task.  The latest offset is ``end`` when
    given, else the current time less ``lag_seconds``; a replayed batch reads
    exactly the same slices, since both ends of the range are stored.
    """

    def __init__(self, options: dict):
        self.options = options
        self.pages = PagesReader(options)
        self.step = int(options.get("step_seconds", "3600"))
        self.lag = int(options.get("lag_seconds", "0"))

    def initialOffset(self) -> dict:
        return {"until": self.options["start"]}

    def latestOffset(self) -> dict:
        if self.options.get("end"):
            return {"until": self.options["end"]}
        now = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=self.lag)
        return {"until": _iso(now)}

    def partitions(self, start: dict, end: dict):
        first, last = _instant(start["until"]), _instant(end["until"])
        template = self.options["template"]
        out, index = [], 0
        while first < last:
            stop = min(first + dt.timedelta(seconds=self.step), last)
            out.append(StartPartition(index, template.format(start=_iso(first), end=_iso(stop))))
            first, index = stop, index + 1
        return out

    def read(self, partition: StartPartition):
        return self.pages.read(partition)


class PagesSource(DataSource):
    """Pages of a paginated API, one partition per start request."""

    @classmethod
    def name(cls) -> str:
        return "tidemark_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagesReader(dict(self.options))

    def streamReader(self, schema):
        return SlicedPagesStreamReader(dict(self.options))


def register(spark) -> None:
    spark.dataSource.register(PagesSource)
