import pytest

from skyops.plans import dashboards as D
from tests.compare import assert_same, duck

CASES = [
    (D.sql_dashboard_hot_intervals, D.HOT_INTERVALS_SQL),
    (D.count_by_key, D.COUNT_BY_SERVER_SQL),
    (D.distinct_count, D.DISTINCT_DATABASES_SQL),
    (D.peak_above, D.PEAK_CPU_ABOVE_SQL),
    (D.interval_measure, D.HOURLY_STORAGE_SQL),
    (D.drill_down, D.DRILL_DOWN_SQL),
    (D.health_bands, D.HEALTH_BANDS_SQL),
    (D.summary_with_series, D.SERIES_SQL),
    (D.search_log, D.SEARCH_LOG_SQL),
    (D.search_any, D.SEARCH_ANY_SQL),
    (D.search_wildcard, D.SEARCH_WILDCARD_SQL),
    (D.search_recent, D.SEARCH_RECENT_SQL),
    (D.last_closed_period, D.LAST_CLOSED_HOUR_SQL),
    (D.default_and_link, D.DEFAULT_AND_LINK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)


def test_hot_intervals_has_rows(spark, sf001):
    assert D.sql_dashboard_hot_intervals(spark, sf001).count() > 0


def test_availability_failures_matches_brute_force(spark):
    import datetime as dt
    from collections import defaultdict

    from skyops.operators import measure as M

    def t(h, m):
        return dt.datetime(2025, 10, 1, h, m, tzinfo=dt.timezone.utc)

    probes = [("web", "us", t(12, 0), 200, 100), ("web", "eu", t(12, 1), 500, 100),
              ("web", "ap", t(12, 2), 200, 40000), ("web", "us", t(12, 4), 200, 100),
              ("web", "us", t(12, 6), 200, 100), ("web", "eu", t(12, 7), 503, 10),
              ("web", "eu", t(12, 8), None, 10), ("web", "ap", t(12, 9), 200, None),
              ("api", "us", t(12, 0), 204, 5), ("api", "us", t(13, 0), 200, 5),
              ("gone", "us", t(12, 0), 500, 5), ("web", "us", None, 500, 5)]
    tests = [("web", 200, 30, 300, 2), ("api", 200, 1, 3600, 1)]
    got = sorted((r.test, r.period_start.replace(tzinfo=None), r.probes, r.failures, r.locations, r.failed_locations)
                 for r in M.availability_failures(
                     spark.createDataFrame(probes, "test string, location string, ts timestamp, status int, duration_ms int"),
                     spark.createDataFrame(tests, "test string, expected int, timeout_secs int, frequency_secs int, "
                                                  "failed_location_count int")).collect())
    conf = {name: (exp, tmo, freq, need) for name, exp, tmo, freq, need in tests}
    cells = defaultdict(lambda: defaultdict(list))
    for name, loc, ts, status, ms in probes:
        if name not in conf or ts is None:
            continue
        exp, tmo, freq, need = conf[name]
        epoch = int(ts.timestamp())
        start = dt.datetime.fromtimestamp(epoch - epoch % freq, dt.timezone.utc).replace(tzinfo=None)
        cells[(name, start)][loc].append(status != exp or ms is None or ms > tmo * 1000)
    want = []
    for (name, start), locs in cells.items():
        failed = sum(1 for f in locs.values() if any(f))
        if failed >= conf[name][3]:
            want.append((name, start, sum(len(f) for f in locs.values()), sum(sum(f) for f in locs.values()),
                         len(locs), failed))
    assert got == sorted(want)
    assert [g[0] for g in got].count("web") == 2


def test_regional_revenue_matches_sql_up_to_the_order_of_addition(spark, sf001, odd):
    for tables in (sf001, odd):
        key = lambda row: tuple(map(str, row[:4]))
        got = sorted((tuple(r) for r in D.regional_revenue_report(spark, tables).collect()), key=key)
        want = sorted(duck(tables).execute(D.REGIONAL_REVENUE_SQL).fetchall(), key=key)
        assert [r[:4] for r in got] == [r[:4] for r in want] and len(got) > 0
        assert [r[4] for r in got] == pytest.approx([r[4] for r in want], rel=1e-12)


def test_a_series_without_repeats_takes_two_shuffles(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = D.summary_with_series(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning") == 2
