"""Reports on how a product is used, from the exported events.

Lines repeat within and across day slices, and one service account can hold a
large share of all lines.  So every report first reduces the lines to a few
rows per user and time span, which Spark does before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.connectors import mixpanel as M
from tidemark.functions import coerce as C
from tidemark.functions import json as J
from tidemark.functions.times import floor_to_period, seconds_between, utc_date
from tidemark.operators import changes as K
from tidemark.sources import pages as S
from tidemark.tables import read_table

SESSION_GAP_SECONDS = 1800
FUNNEL = ("Page View", "Add To Cart", "Checkout Started", "Purchase")


def user_events(spark: SparkSession, root: str) -> DataFrame:
    """``distinct_id``, ``time`` and trimmed ``event`` name of the good lines that have a user and a time in epoch seconds."""
    lines = M.parse_lines(read_table(spark, root, "export_lines")).where("is_good")
    name = F.regexp_replace(C.text_value(J.field(F.col("v"), "event")), r"^\s+|\s+$", "")
    found = lines.select(C.text_value(M.prop("distinct_id")).alias("distinct_id"),
                         C.epoch_seconds_to_timestamp(C.text_value(M.prop("time"))).alias("time"), name.alias("event"))
    return found.where("distinct_id is not null and time is not null")


def event_sessions(spark: SparkSession, root: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions of every user, which end after ``gap`` seconds without an event.

    Events in one span of ``gap`` seconds are always of one session, so each
    span becomes one row before the spans of a user are put in order.
    """
    events = user_events(spark, root).distinct()
    spans = events.groupBy("distinct_id", floor_to_period(F.col("time"), gap).alias("span")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("events"),
        F.count_if(F.col("event") == "Purchase").alias("purchases"))
    in_order = Window.partitionBy("distinct_id").orderBy("span")
    starts = F.coalesce(seconds_between(F.col("first"), F.lag("last").over(in_order)) > gap, F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("distinct_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("session")


def purchase_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Users per day who viewed a page, then filled a cart, then went to the checkout, then bought.

    The first view and the last purchase bound a user's way through the day.
    It is complete if the first cart after that view comes no later than the
    last checkout before that purchase.
    """
    events = user_events(spark, root).withColumn("day", utc_date(F.col("time")))
    view, cart, checkout, purchase = (F.when(F.col("event") == name, F.col("time")) for name in FUNNEL)
    users = events.groupBy("day", "distinct_id").agg(
        F.min(view).alias("first_view"), F.max(checkout).alias("last_checkout"), F.max(purchase).alias("last_purchase"))
    steps = events.where(F.col("event").isin(*FUNNEL[1:3]))
    # Grouped by the keys of the join, so the rows of a user aren't shuffled again.
    ways = users.join(steps, ["day", "distinct_id"], "left").groupBy("day", "distinct_id").agg(
        F.any_value("first_view").alias("first_view"), F.any_value("last_checkout").alias("last_checkout"),
        F.min(F.when(cart >= F.col("first_view"), F.col("time"))).alias("next_cart"),
        F.max(F.when(checkout <= F.col("last_purchase"), F.col("time"))).alias("paid_checkout"))
    return ways.groupBy("day").agg(
        F.count("first_view").alias("viewed"), F.count("next_cart").alias("carted"),
        F.count_if(F.col("last_checkout") >= F.col("next_cart")).alias("checked_out"),
        F.count_if(F.col("paid_checkout") >= F.col("next_cart")).alias("purchased"))


def user_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen in a week, how many came back in each later one; weeks are named by their Monday."""
    day = utc_date(F.col("time"))
    weeks = user_events(spark, root).select("distinct_id", F.date_sub(day, F.weekday(day)).alias("active_week")).distinct()
    first = F.min("active_week").over(Window.partitionBy("distinct_id"))
    counts = weeks.withColumn("first_week", first).groupBy("first_week", "active_week").agg(F.count("*").alias("active_users"))
    everyone = F.max("active_users").over(Window.partitionBy("first_week"))
    return counts.select("first_week", "active_week", everyone.alias("new_users"), "active_users")


def cohort_members(pages: DataFrame) -> DataFrame:
    """``cohort_id`` and ``distinct_id`` of all members, from the last readable answer to every request."""
    answers = S.ok_pages(pages, "mixpanel", "cohort_members").where(F.try_parse_json("body").isNotNull())
    last = K.latest_per_key(answers.select("request", "fetched_at", "page_id", "body"), ["request"], ["fetched_at", "page_id"])
    members = last.select(F.regexp_extract("request", r"[?&]cohort=(\d+)", 1).try_cast("bigint").alias("cohort_id"),
                          F.explode(J.as_elements(J.field(F.try_parse_json("body"), "results"))).alias("rec"))
    return members.select("cohort_id", C.text_value(J.field(F.col("rec"), "$distinct_id")).alias("distinct_id")).where(
        "cohort_id is not null and distinct_id != ''").distinct()


def cohort_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Members of every cohort, and how many of them were active and bought on each day."""
    members = cohort_members(read_table(spark, root, "object_pages"))
    bought: Column = F.coalesce(F.col("event") == "Purchase", F.lit(False))
    days = user_events(spark, root).groupBy("distinct_id", utc_date(F.col("time")).alias("day")).agg(F.max(bought).alias("bought"))
    active = members.join(days, "distinct_id").groupBy("cohort_id", "day").agg(
        F.count("*").alias("active_members"), F.count_if("bought").alias("buying_members"))
    sizes = members.groupBy("cohort_id").agg(F.count("*").alias("members"))
    return active.join(sizes, "cohort_id").select("cohort_id", "day", "members", "active_members", "buying_members")


# ---------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_EVENTS = f"""
SELECT DISTINCT distinct_id, time, regexp_replace(event, '^\\s+|\\s+$', '', 'g') AS event, CAST(time AS DATE) AS day
FROM ({M.EVENTS_SQL}) WHERE distinct_id IS NOT NULL AND time IS NOT NULL
"""

SESSIONS_SQL = f"""
WITH e AS ({_EVENTS}),
g AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY distinct_id ORDER BY time) > INTERVAL 1800 SECOND, true) AS fresh FROM e),
s AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY distinct_id ORDER BY time) AS session FROM g)
SELECT distinct_id, min(time) AS started_at, max(time) AS ended_at, count(*) AS events, count(*) FILTER (WHERE event = 'Purchase') AS purchases
FROM s GROUP BY distinct_id, session
"""

FUNNEL_SQL = f"""
WITH e AS ({_EVENTS}),
a AS (SELECT day, distinct_id, min(time) AS t FROM e WHERE event = 'Page View' GROUP BY ALL),
b AS (SELECT day, distinct_id, min(e.time) AS t FROM e JOIN a USING (day, distinct_id) WHERE event = 'Add To Cart' AND e.time >= a.t GROUP BY ALL),
c AS (SELECT day, distinct_id, min(e.time) AS t FROM e JOIN b USING (day, distinct_id) WHERE event = 'Checkout Started' AND e.time >= b.t GROUP BY ALL),
d AS (SELECT day, distinct_id, min(e.time) AS t FROM e JOIN c USING (day, distinct_id) WHERE event = 'Purchase' AND e.time >= c.t GROUP BY ALL)
SELECT day, (SELECT count(*) FROM a WHERE a.day = x.day) AS viewed, (SELECT count(*) FROM b WHERE b.day = x.day) AS carted,
       (SELECT count(*) FROM c WHERE c.day = x.day) AS checked_out, (SELECT count(*) FROM d WHERE d.day = x.day) AS purchased
FROM (SELECT DISTINCT day FROM e) x
"""

RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT distinct_id, CAST(date_trunc('week', day) AS DATE) AS active_week FROM ({_EVENTS})),
f AS (SELECT distinct_id, min(active_week) AS first_week FROM w GROUP BY ALL),
n AS (SELECT first_week, count(*) AS new_users FROM f GROUP BY ALL)
SELECT first_week, active_week, any_value(new_users) AS new_users, count(*) AS active_users
FROM w JOIN f USING (distinct_id) JOIN n USING (first_week) GROUP BY ALL
"""

COHORT_ACTIVITY_SQL = f"""
WITH p AS (SELECT request, CAST(body AS JSON) AS body FROM object_pages
    WHERE source = 'mixpanel' AND table_name = 'cohort_members' AND status_code = 200 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY request ORDER BY fetched_at DESC, page_id DESC) = 1),
r AS (SELECT request, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS rec FROM p),
m AS (SELECT DISTINCT CAST(regexp_extract(request, '[?&]cohort=(\\d+)', 1) AS BIGINT) AS cohort_id,
    json_extract_string(rec, '$."$distinct_id"') AS distinct_id FROM r WHERE json_extract_string(rec, '$."$distinct_id"') <> ''),
n AS (SELECT cohort_id, count(*) AS members FROM m GROUP BY ALL)
SELECT cohort_id, day, any_value(members) AS members, count(DISTINCT distinct_id) AS active_members,
       count(DISTINCT distinct_id) FILTER (WHERE event = 'Purchase') AS buying_members
FROM m JOIN ({_EVENTS}) e USING (distinct_id) JOIN n USING (cohort_id) GROUP BY cohort_id, day
"""
