import re
import statistics

import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import cloudwatch as W

CASES = [
    (W.metric_datapoints, W.DATAPOINTS_SQL),
    (W.cloudwatch_metrics_ingest, W.INGEST_SQL),
    (W.metric_rollup, W.ROLLUP_SQL),
    (W.metric_series_catalog, W.SERIES_CATALOG_SQL),
    (W.metric_reconcile, W.RECONCILE_SQL),
    (W.metric_dimension_filter, W.DIMENSION_FILTER_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_jobs_match_expected_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("given,period", [(None, 300), (125, 120), (1, 60), (59, 60), (60, 60), (3600, 3600)])
def test_rollup_period_rounding(given, period):
    assert W.rollup_period(given) == period


def test_baselines_hold_exactly_the_span_before_a_point(spark):
    span, times = 100, [0, 7, 99, 100, 107, 150, 199, 200, 207, 250, 251, 350, 351, 900]
    values = {t: float(t * 37 % 11) for t in times}
    rows = spark.createDataFrame([(t, values[t]) for t in times], "t long, value double").selectExpr(
        "'n' as namespace", "'m' as metric_name", "'Sum' as statistic", "'r' as region", "array(struct('k' as key, 'v' as value)) as dim_entries",
        "timestamp_micros(t) as timestamp", "value")
    got = {r.t: r for r in W.with_baselines(rows, span).selectExpr("unix_micros(timestamp) as t", "n", "baseline_mean", "baseline_stddev").collect()}
    assert sorted(got) == times
    for t in times:
        before = [values[u] for u in times if t - span <= u < t]
        assert got[t].n == len(before)
        assert got[t].baseline_mean == (pytest.approx(statistics.mean(before)) if before else None)
        assert got[t].baseline_stddev == (pytest.approx(statistics.stdev(before)) if len(before) > 1 else None)


def test_anomaly_work_does_not_grow_with_the_points_in_a_day(spark):
    plan = W.metric_anomalies(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    starts = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan)
    # A frame that starts anywhere else is added up anew for every point.
    assert starts and set(starts) == {"unboundedpreceding$()"}
