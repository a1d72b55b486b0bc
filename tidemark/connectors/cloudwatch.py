"""Cloud-metric tables from raw metric data requests and their results.

``metric_queries`` holds one row per query of an hourly request (namespace,
metric, statistic, period, region and dimension pairs); ``metric_results``
holds the answers: parallel ``timestamps`` (ISO, newest first) and ``values``
arrays per query id.  Every hourly read re-fetches the previous minutes, so
points repeat across results and are landed once, the latest fetch winning.

A series is (namespace, metric_name, statistic, region, dimensions).  The
dimension set is kept as its entries sorted by name, a form Spark can group
and compare; it becomes a map only in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions import coerce as C
from tidemark.functions.maps import clean_pairs
from tidemark.functions.times import floor_to_period
from tidemark.operators import changes as K
from tidemark.operators import reshape as P
from tidemark.plans.publish import write_keyed
from tidemark.tables import read_table

SERIES = ["namespace", "metric_name", "statistic", "region", "dim_entries"]
# Rollup statistics and the aggregate each one is.
ROLLUPS = ["Average", "Sum", "SampleCount", "Maximum", "Minimum"]
DEFAULT_PERIOD = 300
# Look-back applied to the metric cursor, in seconds.
LOOKBACK_SECONDS = 300


def rollup_period(period: int | None) -> int:
    """The period in seconds: 300 by default, rounded down to a multiple of 60, 1 to 59 becoming 60."""
    if period is None:
        return DEFAULT_PERIOD
    period = int(period)
    if period < 1:
        raise ValueError("period must be positive")
    return max(60, period - period % 60)


def query_catalog(queries: DataFrame) -> DataFrame:
    """One row per (request_id, query_id), with the dimension pairs cleaned and sorted."""
    return (queries.select("request_id", "query_id", "namespace", "metric_name", "statistic", "region",
                           "period", clean_pairs(F.col("dimensions")).alias("dim_entries"))
            .dropDuplicates(["request_id", "query_id"]))


def attach_series(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Results joined to their query by request and query id; unknown ids are dropped."""
    return results.join(catalog, ["request_id", "query_id"], "inner")


def datapoints(results: DataFrame, queries: DataFrame) -> DataFrame:
    """One row per position of each matched result, up to the shorter array; NULL values kept."""
    matched = attach_series(
        results.select("result_id", "request_id", "query_id", "fetched_at", "timestamps", "values"),
        query_catalog(queries))
    points = P.unzip_series(matched, "timestamps", "values", "ts_text", "value")
    return points.withColumn("timestamp", C.iso_to_timestamp(F.col("ts_text"))).drop("ts_text")


def landed_points(points: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """One point per series and timestamp: the value of the latest fetch, ties to the greatest result id."""
    return K.latest_per_key(points.select(*series, "timestamp", "value", "fetched_at", "result_id"),
                            [*series, "timestamp"], ["fetched_at", "result_id"], payload=["value"])


def with_dimensions(df: DataFrame) -> DataFrame:
    return df.withColumn("dimensions", F.map_from_entries("dim_entries")).drop("dim_entries")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "metric_results"), read_table(spark, root, "metric_queries")


def metric_datapoints(spark: SparkSession, root: str) -> DataFrame:
    """Raw metric results as one row per data point with the series attached."""
    pts = datapoints(*_inputs(spark, root))
    return with_dimensions(pts).select("result_id", "namespace", "metric_name", "statistic", "region",
                                       "timestamp", "value", "dimensions")


def cloudwatch_metrics_ingest(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Metric points landed once each despite the overlap every hourly read re-fetches.

    Points are merged into the table at ``destination``, keyed by series and timestamp, so points
    already landed by an earlier read are replaced, never repeated.
    """
    pts = datapoints(*_inputs(spark, root)).select(*SERIES, "timestamp", "value", "fetched_at", "result_id")
    landed = write_keyed(spark, pts, "metrics", [*SERIES, "timestamp"], ["fetched_at", "result_id"],
                         destination=destination)
    return with_dimensions(landed).select("namespace", "metric_name", "statistic", "region", "dimensions",
                                          "timestamp", "value")


def rollup(points: DataFrame, series: Sequence[str], period: int) -> DataFrame:
    """Average, sum, count, maximum and minimum over non-NULL values per series and period."""
    v = F.col("value")
    start = floor_to_period(F.col("timestamp"), period).alias("period_start")
    return points.groupBy(*series, start).agg(
        F.avg(v).alias("average"), F.sum(v).alias("sum"), F.count(v).alias("sample_count"),
        F.max(v).alias("maximum"), F.min(v).alias("minimum"))


def metric_rollup(spark: SparkSession, root: str, period: int | None = None) -> DataFrame:
    """Metric points rolled up to fixed periods, one row per series, period and statistic."""
    pts = landed_points(datapoints(*_inputs(spark, root)))
    pts = pts.withColumnRenamed("statistic", "source_statistic")
    series = ["namespace", "metric_name", "source_statistic", "region", "dim_entries"]
    wide = rollup(pts, series, rollup_period(period))
    long = wide.select(*series, "period_start", F.explode(F.array(
        *[F.struct(F.lit(name).alias("rollup"), F.col(col).cast("double").alias("value"))
          for name, col in zip(ROLLUPS, ["average", "sum", "sample_count", "maximum", "minimum"])]
    )).alias("_r")).select(*series, "period_start", "_r.rollup", "_r.value")
    return with_dimensions(long).select("namespace", "metric_name", "source_statistic", "region", "dimensions",
                                        "period_start", "rollup", "value")


def with_baselines(points: DataFrame, span: int) -> DataFrame:
    """Points with number, mean and sample deviation of their series' values in the ``span`` microseconds before.

    Time is cut into slices as long as the span.  What came before a point is then the start of its own slice and
    the end of the slice before, which is laid over it.  Both are running totals, so the work grows with the points
    and not with how many of them a span holds, and a long series is spread over many tasks.
    """
    at = F.unix_micros("timestamp")
    laid = F.explode(F.array(F.struct(at.alias("at"), F.col("value").alias("own"), F.lit(None).cast("double").alias("old")),
                             F.struct((at + span).alias("at"), F.lit(None).cast("double").alias("own"), F.col("value").alias("old"))))
    rows = points.select(*SERIES, "timestamp", "value", laid.alias("_p")).select(*SERIES, "timestamp", "value", "_p.*")
    slices = Window.partitionBy(*SERIES, F.col("at") - F.pmod("at", F.lit(span)))
    start = slices.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    end = slices.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def totals(name: str, frame: WindowSpec) -> Column:
        return F.struct(F.count(name).over(frame).alias("n"), F.coalesce(F.avg(name).over(frame), F.lit(0.0)).alias("mean"),
                        F.coalesce(F.var_pop(name).over(frame), F.lit(0.0)).alias("spread"),
                        F.min(name).over(frame).alias("low"), F.max(name).over(frame).alias("high"))

    both = rows.select("*", totals("own", start).alias("a"), totals("old", end).alias("b")).where("own is not null")
    n = F.col("a.n") + F.col("b.n")
    low, high = F.least("a.low", "b.low"), F.greatest("a.high", "b.high")
    mean = F.try_divide(F.col("a.n") * F.col("a.mean") + F.col("b.n") * F.col("b.mean"), n)
    between = F.try_divide(F.col("a.n") * F.col("b.n") * F.pow(F.col("a.mean") - F.col("b.mean"), F.lit(2)), n)
    squares = F.col("a.n") * F.col("a.spread") + F.col("b.n") * F.col("b.spread") + between
    # Equal values have no spread, which rounding of the two means would hide.
    return both.select(*SERIES, "timestamp", "value", n.alias("n"), F.when(low == high, low).otherwise(mean).alias("baseline_mean"),
                       F.sqrt(F.try_divide(F.when(low == high, 0.0).otherwise(squares), n - 1)).alias("baseline_stddev"))


def metric_anomalies(spark: SparkSession, root: str, hours: int = 24, fewest: int = 30, deviations: float = 3) -> DataFrame:
    """Points more than ``deviations`` standard deviations from the mean of their series in the ``hours`` before.

    Points with fewer than ``fewest`` others before them are left out, and so
    are differences below a billionth of the mean, which are rounding.
    """
    pts = landed_points(datapoints(*_inputs(spark, root))).where("timestamp is not null and abs(value) < double('infinity')")
    known = with_baselines(pts, hours * 3_600_000_000)
    apart = F.abs(F.col("value") - F.col("baseline_mean"))
    far = (apart > deviations * F.col("baseline_stddev")) & (apart >= 1e-9 * F.abs("baseline_mean"))
    return with_dimensions(known.where((F.col("n") >= fewest) & far)).select(
        "namespace", "metric_name", "statistic", "region", "dimensions", "timestamp", "value", "baseline_mean", "baseline_stddev")


def metric_series_catalog(spark: SparkSession, root: str, statistics: Sequence[str] = ("Average",)) -> DataFrame:
    """The distinct metric series of the queries, each crossed with the requested statistics."""
    cat = query_catalog(read_table(spark, root, "metric_queries"))
    series = cat.select("namespace", "metric_name", "region", "dim_entries").distinct()
    crossed = series.withColumn("statistic", F.explode(F.array(*[F.lit(s) for s in statistics])))
    return with_dimensions(crossed).select("namespace", "metric_name", "region", "dimensions", "statistic")


def metric_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per request: queries asked, landed and missing, and results that match no query of it."""
    results, queries = _inputs(spark, root)
    asked = queries.select("request_id", "query_id").distinct().withColumn("_asked", F.lit(True))
    got = results.groupBy("request_id", "query_id").agg(F.count("*").alias("_results"))
    both = asked.join(got, ["request_id", "query_id"], "full_outer")
    is_asked = F.coalesce(F.col("_asked"), F.lit(False))
    summary = both.groupBy("request_id").agg(
        F.count_if(is_asked).alias("asked"),
        F.count_if(is_asked & F.col("_results").isNotNull()).alias("landed"),
        F.coalesce(F.sum(F.when(~is_asked, F.col("_results"))), F.lit(0)).cast("bigint").alias("orphans"))
    return (summary.where(F.col("asked") > 0)
            .select("request_id", "asked", "landed", (F.col("asked") - F.col("landed")).alias("missing"), "orphans"))


def metric_dimension_filter(spark: SparkSession, root: str, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Queries whose dimension map holds every given name and value (by default Stage = prod)."""
    wanted = {"Stage": "prod"} if dimensions is None else dimensions
    queries = read_table(spark, root, "metric_queries").select(
        "request_id", "query_id", "namespace", "metric_name",
        F.map_from_entries(clean_pairs(F.col("dimensions"))).alias("dims"))
    return P.attribute_filter(queries, dimensions=wanted, dims_col="dims").drop("dims")


# ---------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_DIMS = """list_sort(list_transform(list_filter(list_transform(dimensions, lambda p, i: struct_pack(p := p, i := i)),
    lambda x: coalesce(length(x.p.name), 0) > 0 AND coalesce(length(x.p.value), 0) > 0
      AND NOT coalesce(list_bool_or(list_transform(list_slice(dimensions, x.i + 1, len(dimensions)),
          lambda q: q.name = x.p.name AND coalesce(length(q.value), 0) > 0)), false)),
    lambda x: struct_pack(key := x.p.name, value := x.p.value)))"""

_Q = f"""
SELECT DISTINCT ON (request_id, query_id) request_id, query_id, namespace, metric_name, statistic, region,
       {_DIMS} AS dims
FROM metric_queries
"""

_POINTS = f"""
SELECT r.result_id, r.fetched_at, q.namespace, q.metric_name, q.statistic, q.region, q.dims,
       CAST(r.timestamps[i] AS TIMESTAMPTZ) AS timestamp, r."values"[i] AS value
FROM metric_results r JOIN ({_Q}) q USING (request_id, query_id),
     range(1, least(len(r.timestamps), len(r."values")) + 1) t(i)
"""

DATAPOINTS_SQL = f"""
SELECT result_id, namespace, metric_name, statistic, region, timestamp, value,
       map_from_entries(dims) AS dimensions FROM ({_POINTS})
"""

_LANDED = f"""
SELECT * FROM ({_POINTS})
QUALIFY row_number() OVER (PARTITION BY namespace, metric_name, statistic, region, dims, timestamp
        ORDER BY fetched_at DESC, result_id DESC) = 1
"""

INGEST_SQL = f"""
SELECT namespace, metric_name, statistic, region, map_from_entries(dims) AS dimensions, timestamp, value
FROM ({_LANDED})
"""

ROLLUP_SQL = f"""
WITH g AS (
  SELECT namespace, metric_name, statistic AS source_statistic, region, dims,
         make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) * 300000000 AS BIGINT)) AS period_start,
         avg(value) AS a, sum(value) AS s, CAST(count(value) AS DOUBLE) AS c, max(value) AS mx, min(value) AS mn
  FROM ({_LANDED}) GROUP BY ALL)
SELECT namespace, metric_name, source_statistic, region, map_from_entries(dims) AS dimensions,
       CAST(period_start AS TIMESTAMPTZ) AS period_start, r.rollup, r.value
FROM g, LATERAL (VALUES ('Average', a), ('Sum', s), ('SampleCount', c), ('Maximum', mx), ('Minimum', mn)) r(rollup, value)
"""

SERIES_CATALOG_SQL = f"""
SELECT DISTINCT namespace, metric_name, region, map_from_entries(dims) AS dimensions, 'Average' AS statistic
FROM ({_Q})
"""

RECONCILE_SQL = """
WITH q AS (SELECT DISTINCT request_id, query_id FROM metric_queries),
r AS (SELECT request_id, query_id, count(*) AS n FROM metric_results GROUP BY ALL)
SELECT request_id, count(*) AS asked,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM r WHERE r.request_id = q.request_id AND r.query_id = q.query_id)) AS landed,
       count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM r WHERE r.request_id = q.request_id AND r.query_id = q.query_id)) AS missing,
       coalesce((SELECT sum(n) FROM r WHERE r.request_id = q.request_id
                 AND NOT EXISTS (SELECT 1 FROM q q2 WHERE q2.request_id = r.request_id AND q2.query_id = r.query_id)), 0)
         AS orphans
FROM q GROUP BY request_id
"""

DIMENSION_FILTER_SQL = f"""
SELECT request_id, query_id, namespace, metric_name FROM (
  SELECT *, map_from_entries({_DIMS}) AS m FROM metric_queries)
WHERE m['Stage'] = 'prod'
"""


def metric_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per landed series: first and last point, points landed, and points missing at the query period.

    A series here also carries its query period; ``missing_points`` counts the
    period steps between the first and last point that have no point.
    """
    pts = datapoints(*_inputs(spark, root))
    landed = landed_points(pts, [*SERIES, "period"])
    per = landed.groupBy(*SERIES, "period").agg(
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.count("*").alias("points"))
    span = F.unix_seconds(F.col("last_timestamp")) - F.unix_seconds(F.col("first_timestamp"))
    expected = F.floor(span / F.col("period")) + 1
    return with_dimensions(per).select(
        "namespace", "metric_name", "statistic", "region", "dimensions", "period", "first_timestamp",
        "last_timestamp", "points", F.greatest(expected - F.col("points"), F.lit(0)).cast("bigint").alias("missing_points"))


SERIES_GAPS_SQL = f"""
WITH q AS (SELECT DISTINCT ON (request_id, query_id) request_id, query_id, namespace, metric_name, statistic,
                  region, period, {_DIMS} AS dims FROM metric_queries),
p AS (SELECT r.result_id, r.fetched_at, q.namespace, q.metric_name, q.statistic, q.region, q.period, q.dims,
             CAST(r.timestamps[i] AS TIMESTAMPTZ) AS timestamp
      FROM metric_results r JOIN q USING (request_id, query_id),
           range(1, least(len(r.timestamps), len(r."values")) + 1) t(i)),
d AS (SELECT DISTINCT namespace, metric_name, statistic, region, period, dims, timestamp FROM p)
SELECT namespace, metric_name, statistic, region, map_from_entries(dims) AS dimensions, period,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS points,
       CAST(greatest(floor((epoch(max(timestamp)) - epoch(min(timestamp))) / period) + 1 - count(*), 0) AS BIGINT)
         AS missing_points
FROM d GROUP BY namespace, metric_name, statistic, region, period, dims
"""

ANOMALIES_SQL = f"""
WITH p AS (SELECT * FROM ({_LANDED}) WHERE isfinite(value) AND timestamp IS NOT NULL),
b AS (SELECT a.namespace, a.metric_name, a.statistic, a.region, a.dims, a.timestamp, a.value, count(*) AS n,
        avg(b.value) AS baseline_mean, stddev_samp(b.value) AS baseline_stddev
    FROM p a JOIN p b ON a.namespace = b.namespace AND a.metric_name = b.metric_name AND a.statistic = b.statistic AND a.region = b.region
        AND a.dims = b.dims AND b.timestamp < a.timestamp AND b.timestamp >= a.timestamp - INTERVAL 24 HOUR
    GROUP BY ALL)
SELECT * EXCLUDE (dims, n), map_from_entries(dims) AS dimensions FROM b
WHERE n >= 30 AND abs(value - baseline_mean) > 3 * baseline_stddev AND abs(value - baseline_mean) >= 1e-9 * abs(baseline_mean)
"""
