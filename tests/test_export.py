import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import mixpanel as M

CASES = [
    (M.export_parse_stats, M.PARSE_STATS_SQL),
    (M.events_append_log, M.APPEND_LOG_SQL),
    (M.events_current, M.CURRENT_EVENTS_SQL),
    (M.export_time_slices, M.TIME_SLICES_SQL),
    (M.events_daily_counts, M.DAILY_COUNTS_SQL),
    (M.coerce_floats, M.CART_VALUES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_export_jobs_match_expected_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


def test_append_log_reports_skipped_lines(spark):
    root = data_dir("odd")
    events = M.events_append_log(spark, root)
    folder = events.inputFiles()[0].split("/data/")[0]
    report = spark.read.parquet(folder + "/_loads").first()
    stats = M.export_parse_stats(spark, root).groupBy().sum().first()
    assert (report.lines, report.blank_lines, report.corrupt_lines, report.good_lines) == (
        stats["sum(lines)"], stats["sum(blank_lines)"], stats["sum(corrupt_lines)"], stats["sum(good_lines)"])
    assert report.good_lines == events.count()
