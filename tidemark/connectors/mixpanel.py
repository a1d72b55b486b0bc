"""Product-analytics tables from the raw event export and profile pages.

The export is JSON lines, one row per line with the day slice that returned
it.  A line is blank if empty or white space, good if it parses as a JSON
object, corrupt otherwise (truncated text, arrays, bare values).  Each good
line is ``{"event": name, "properties": {...}}``; standard properties are
lifted to columns and the rest kept as a custom-property map.  Lines repeat
within and across day slices, so ``$insert_id`` deduplicates events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.connectors import objects as O
from tidemark.functions import coerce as C
from tidemark.functions import json as J
from tidemark.functions.times import utc_date
from tidemark.operators import changes as K
from tidemark.plans.publish import append_with_report, write_table
from tidemark.sources import pages as S
from tidemark.sqlcheck import jtext, jtextmap, jts, page_elements
from tidemark.tables import read_table, stream_table

# Standard event properties, never kept among the custom properties.
STANDARD_PROPERTIES = [
    "time", "distinct_id", "$browser", "$browser_version", "$city", "$current_url", "$device_id",
    "$initial_referrer", "$initial_referring_domain", "$lib_version", "$mp_api_endpoint",
    "$mp_api_timestamp_ms", "$os", "$region", "$screen_height", "$screen_width", "mp_country_code",
    "mp_lib", "mp_processing_time_ms", "mp_sent_by_lib_version",
]
# Standard properties lifted to their own columns, as (column, property).
LIFTED_PROPERTIES = [("distinct_id", "distinct_id"), ("os", "$os"), ("browser", "$browser"),
                     ("city", "$city"), ("country_code", "mp_country_code")]
# Profile properties lifted to text columns named without the "$".
PROFILE_PROPERTIES = ["$city", "$email"]
# First day of the export range and the length of one export request, in days.
EXPORT_START = "2025-03-01"
SLICE_DAYS = 7

BLANK_LINE = r"^\s*$"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each export line with ``v`` (the parsed line), ``is_blank``, ``is_good`` and ``is_corrupt``."""
    parsed = lines.withColumn("v", F.try_parse_json("line"))
    blank = F.col("line").rlike(BLANK_LINE)
    good = ~blank & J.is_object(F.col("v"))
    return parsed.withColumns({"is_blank": blank, "is_good": good, "is_corrupt": ~blank & ~good})


def prop(name: str) -> Column:
    return J.field(F.col("v"), "properties", name)


def event_columns() -> list[Column]:
    """Typed columns of a good line: event as given, insert id, time and lifted properties."""
    return [
        C.text_value(J.field(F.col("v"), "event")).alias("event"),
        C.text_value(prop("$insert_id")).alias("insert_id"),
        C.timestamp_value(prop("time")).alias("time"),
        *[C.text_value(prop(p)).alias(c) for c, p in LIFTED_PROPERTIES],
    ]


def custom_properties() -> Column:
    """Every non-standard property as text: strings unquoted, other values as compact JSON.

    Nested objects keep their key order (re-read from the line text).
    """
    raw = F.from_json(J.keep_numbers(F.col("line")), "properties map<string,string>")["properties"]
    entries = J.as_entries(J.field(F.col("v"), "properties"))
    custom = F.map_filter(raw, lambda k, _s: ~k.isin(["$insert_id", *STANDARD_PROPERTIES]))

    return F.transform_values(custom, lambda k, s: C.json_text(F.try_element_at(entries, k), s))


def good_events(spark: SparkSession, root: str) -> DataFrame:
    lines = parse_lines(read_table(spark, root, "export_lines")).where("is_good")
    return lines.select("line_id", *event_columns())


def export_parse_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per export day: all lines, blank, corrupt and good lines, and good lines without an insert id."""
    lines = parse_lines(read_table(spark, root, "export_lines"))
    missing = F.col("is_good") & J.is_null(prop("$insert_id"))
    return lines.groupBy("export_day").agg(
        F.count("*").alias("lines"), F.count_if("is_blank").alias("blank_lines"),
        F.count_if("is_corrupt").alias("corrupt_lines"), F.count_if("is_good").alias("good_lines"),
        F.count_if(missing).alias("missing_insert_id"))


def events_append_log(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Every good exported line appended to the events table as a typed row, no deduplication.

    With the ``destination`` of an earlier call only newly exported files are read and appended.
    Blank and corrupt lines are skipped and counted; the counts go to the
    table's load report.
    """
    lines = parse_lines(stream_table(spark, root, "export_lines"))
    rows = lines.select("line_id", *event_columns(), custom_properties().alias("custom_properties"),
                        F.col("is_good").alias("_keep"), F.col("is_blank").alias("_blank"),
                        F.col("is_corrupt").alias("_corrupt"))
    return append_with_report(rows, "events", {
        "lines": F.count(F.lit(1)), "blank_lines": F.count_if("_blank"),
        "corrupt_lines": F.count_if("_corrupt"), "good_lines": F.count_if("_keep")}, destination)


def events_current(spark: SparkSession, root: str) -> DataFrame:
    """One current row per insert id: the greatest event time, ties to the greatest line id."""
    events = good_events(spark, root).where(F.col("insert_id").isNotNull())
    state = K.latest_per_key(events.select("insert_id", "event", "time", "distinct_id", "line_id"),
                             ["insert_id"], ["time", "line_id"])
    return write_table(spark, state.select("insert_id", "event", "time", "distinct_id", "line_id"), "events_current")


def export_time_slices(spark: SparkSession, root: str, start: str = EXPORT_START,
                       days: int = SLICE_DAYS) -> DataFrame:
    """Lines returned by each export slice: ``days``-day inclusive slices from ``start``, the last clipped."""
    lines = read_table(spark, root, "export_lines").select("export_day")
    first = F.lit(start).cast("date")
    bounds = lines.agg(F.max("export_day").alias("last"))
    slices = bounds.select(F.explode(F.sequence(first, F.col("last"), F.expr(f"INTERVAL {days} DAYS")))
                           .alias("slice_start"), "last")
    slices = slices.select("slice_start", F.least(F.date_add("slice_start", days - 1), F.col("last")).alias("slice_end"))
    offset = F.floor(F.datediff(F.col("export_day"), first) / days) * days
    counts = (lines.where(F.col("export_day") >= first)
              .groupBy(F.date_add(first, offset.cast("int")).alias("slice_start")).agg(F.count("*").alias("lines")))
    return (slices.join(counts, "slice_start", "left")
            .select("slice_start", "slice_end", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def events_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events and users per UTC day and trimmed event name, after deduplication by insert id."""
    events = good_events(spark, root).where(F.col("insert_id").isNotNull())
    name = F.regexp_replace("event", r"^\s+|\s+$", "")
    return (events.groupBy(utc_date(F.col("time")).alias("event_day"), name.alias("event"))
            .agg(F.count_distinct("insert_id").alias("events"), F.count_distinct("distinct_id").alias("users")))


def coerce_floats(spark: SparkSession, root: str) -> DataFrame:
    """``cart_value`` of good lines that carry the key, as double."""
    lines = parse_lines(read_table(spark, root, "export_lines")).where("is_good")
    value = prop("cart_value")
    return lines.where(value.isNotNull()).select("line_id", C.double_value(value).alias("cart_value"))


# ---------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_LINES = r"""
SELECT *, regexp_matches(line, '^\s*$') AS is_blank,
       coalesce(NOT regexp_matches(line, '^\s*$') AND json_type(j) = 'OBJECT', false) AS is_good
FROM (SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM export_lines)
"""


def _p(name: str) -> str:
    return f"json_extract(j, '$.properties.\"{name}\"')"


EVENTS_SQL = f"""
SELECT line_id, {jtext("json_extract(j, '$.event')")} AS event, {jtext(_p("$insert_id"))} AS insert_id,
       {jts(_p("time"))} AS time, {jtext(_p("distinct_id"))} AS distinct_id
FROM ({_LINES}) WHERE is_good
"""

PARSE_STATS_SQL = f"""
SELECT export_day, count(*) AS lines, count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) FILTER (WHERE NOT is_blank AND NOT is_good) AS corrupt_lines,
       count(*) FILTER (WHERE is_good) AS good_lines,
       count(*) FILTER (WHERE is_good AND coalesce(json_type({_p("$insert_id")}), 'NULL') = 'NULL') AS missing_insert_id
FROM ({_LINES}) GROUP BY export_day
"""

_EXCLUDED = ", ".join("'" + k + "'" for k in ["$insert_id", *STANDARD_PROPERTIES])

APPEND_LOG_SQL = f"""
SELECT line_id, {jtext("json_extract(j, '$.event')")} AS event, {jtext(_p("$insert_id"))} AS insert_id,
       {jts(_p("time"))} AS time, {jtext(_p("distinct_id"))} AS distinct_id, {jtext(_p("$os"))} AS os,
       {jtext(_p("$browser"))} AS browser, {jtext(_p("$city"))} AS city,
       {jtext(_p("mp_country_code"))} AS country_code,
       map_from_entries(list_transform(
           list_filter(map_entries(CAST(json_extract(j, '$.properties') AS MAP(VARCHAR, JSON))),
                       lambda e: e.key NOT IN ({_EXCLUDED})),
           lambda e: struct_pack(key := e.key, value := {jtext("e.value")}))) AS custom_properties
FROM ({_LINES}) WHERE is_good
"""

CURRENT_EVENTS_SQL = f"""
SELECT insert_id, event, time, distinct_id, line_id FROM ({EVENTS_SQL}) WHERE insert_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY insert_id ORDER BY time DESC NULLS LAST, line_id DESC) = 1
"""

TIME_SLICES_SQL = """
WITH r AS (SELECT DATE '2025-03-01' AS first, max(export_day) AS last FROM export_lines),
s AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 7 DAY)) AS DATE) AS slice_start, last FROM r)
SELECT slice_start, least(CAST(slice_start + INTERVAL 6 DAY AS DATE), last) AS slice_end,
       (SELECT count(*) FROM export_lines WHERE export_day BETWEEN slice_start
          AND least(CAST(slice_start + INTERVAL 6 DAY AS DATE), last)) AS lines
FROM s
"""

DAILY_COUNTS_SQL = f"""
SELECT CAST(time AS DATE) AS event_day, regexp_replace(event, '^\\s+|\\s+$', '', 'g') AS event,
       count(DISTINCT insert_id) AS events, count(DISTINCT distinct_id) AS users
FROM ({EVENTS_SQL}) WHERE insert_id IS NOT NULL GROUP BY ALL
"""

CART_VALUES_SQL = f"""
SELECT line_id,
       CASE WHEN json_type({_p("cart_value")}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(CAST({_p("cart_value")} AS VARCHAR) AS DOUBLE)
            WHEN json_type({_p("cart_value")}) = 'VARCHAR'
             AND regexp_matches(json_extract_string(j, '$.properties.cart_value'),
                                '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$')
            THEN TRY_CAST(trim(json_extract_string(j, '$.properties.cart_value')) AS DOUBLE) END AS cart_value
FROM ({_LINES}) WHERE is_good AND json_extract(j, '$.properties.cart_value') IS NOT NULL
"""


def mixpanel_engage_profiles(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """Current user profiles: known properties as columns, the others as a text map.

    Profiles last seen before ``since`` are left out; those whose last-seen
    time is missing or bad are kept.
    """
    rec = F.col("rec")
    profiles = S.object_elements(read_table(spark, root, "object_pages"), "mixpanel", "engage", "results").select(
        C.text_value(J.field(rec, "$distinct_id")).alias("distinct_id"),
        C.timestamp_value(J.field(rec, "$properties", "$last_seen")).alias("last_seen"),
        *(C.text_value(J.field(rec, "$properties", p)).alias(p[1:]) for p in PROFILE_PROPERTIES),
        F.map_filter(C.ordered_text_map(rec, F.col("raw"), "$properties"),
                     lambda k, _v: ~k.isin(["$last_seen", *PROFILE_PROPERTIES])).alias("custom_properties"),
        "fetched_at", "page_id", "position").where(F.col("distinct_id") != "")
    if since is not None:
        profiles = profiles.where(F.col("last_seen").isNull() | (F.col("last_seen") >= F.lit(since).try_cast("timestamp")))
    state = K.latest_per_key(profiles, ["distinct_id"], ["last_seen", "fetched_at", "page_id", "position"])
    return write_table(spark, state.drop("fetched_at", "page_id", "position"), "profiles")


def mixpanel_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """The cohorts of the latest list, which comes bare or wrapped."""
    found = O.listed_fields(spark, root, "mixpanel", ["cohorts"], """
        id bigint, name string, description string, count bigint, is_visible bigint, created timestamp""")
    return write_table(spark, found.select(*found.columns[3:]), "cohorts")


def mixpanel_cohort_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per cohort and member, from the last read of each cohort that has all its pages."""
    found = O.listed_fields(spark, root, "mixpanel", ["cohort_members"], "`$properties` map<string,string>")
    return write_table(spark, found.select(C.text_to_long(F.col("parent")).alias("cohort_id"), F.col("record_id").alias("distinct_id"),
                                           C.text_to_timestamp(F.col("properties")["$last_seen"]).alias("last_seen")), "cohort_members")


def _profile(name: str) -> str:
    return f"json_extract(r, '$.\"$properties\".\"{name}\"')"


_LIFTED = ", ".join(f"'{p}'" for p in ["$last_seen", *PROFILE_PROPERTIES])

ENGAGE_PROFILES_SQL = f"""
SELECT * EXCLUDE (fetched_at, page_id, position) FROM (
    SELECT {jtext("""json_extract(r, '$."$distinct_id"')""")} AS distinct_id, {jts(_profile("$last_seen"))} AS last_seen,
           {", ".join(f"{jtext(_profile(p))} AS {p[1:]}" for p in PROFILE_PROPERTIES)},
           {jtextmap("""json_extract(r, '$."$properties"')""", _LIFTED)} AS custom_properties, fetched_at, page_id, position
    FROM ({page_elements("mixpanel", "engage", "$.results", "object_pages")}))
WHERE distinct_id <> ''
QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY last_seen DESC NULLS LAST,
        fetched_at DESC NULLS LAST, page_id DESC, position DESC) = 1
"""
