import pytest
from pyspark.sql import functions as F

from skyops.operators import registry as R
from skyops.plans import registry as P
from tests.compare import assert_same, duck

CASES = [
    (P.lookup_hubs, P.LOOKUP_HUBS_SQL),
    (P.search_hub_text, P.HUB_TEXT_SQL),
    (P.filter_events, P.FILTER_EVENTS_SQL),
    (P.hubs_with_owner, P.HUBS_WITH_OWNER_SQL),
    (P.list_hubs, P.LIST_HUBS_SQL),
    (P.select_pool_members, P.POOL_MEMBERS_SQL),
    (P.expired_allocations, P.EXPIRED_ALLOCATIONS_SQL),
    (P.page_deleted, P.PAGE_DELETED_SQL),
    (P.page_after, P.PAGE_AFTER_SQL),
    (P.unbilled_periods, P.UNBILLED_PERIODS_SQL),
    (P.pending_notifications, P.PENDING_NOTIFICATIONS_SQL),
    (P.best_pool, P.BEST_POOL_SQL),
    (P.duplicate_keys, P.DUPLICATE_EVENT_IDS_SQL),
    (P.locked_rows_report, P.LOCKED_ROWS_SQL),
    (P.hub_unit_hours_job, P.HUB_UNIT_HOURS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)


def test_pages_cover_table_without_overlap(spark):
    df = spark.createDataFrame([(i, f"h{i}") for i in [3, 1, 9, 4, 7, 2, 8]], "hub_id long, name string")
    seen, last = [], None
    while True:
        page = [r.hub_id for r in R.page_after(df, "hub_id", last, 3).collect()]
        if not page:
            break
        seen += page
        last = page[-1]
    assert seen == sorted([3, 1, 9, 4, 7, 2, 8])
    assert R.page_after(df, "hub_id", 4, None).count() == 3


def test_mark_notified_touches_only_billing_keys(spark):
    events = spark.createDataFrame(
        [(1, 4, "p1", None), (2, 4, "p1", None), (3, 4, "p2", "r0"), (4, 2, "p1", None), (5, 4, None, None)],
        "event_id long, event_type int, detail1 string, detail2 string")
    keys = R.pending_notifications(events)
    assert sorted(r.detail1 for r in keys.collect()) == ["p1"]
    marked = {r.event_id: r.detail2 for r in R.mark_notified(events, keys, "rc").collect()}
    assert marked == {1: "rc", 2: "rc", 3: "r0", 4: None, 5: None}


def test_anchor_prefers_last_billing_event(spark):
    import datetime as dt
    t = lambda d: dt.datetime(2025, 10, d)
    events = spark.createDataFrame(
        [(1, 1, t(1)), (1, 4, t(5)), (1, 4, t(3)), (2, 1, t(2)), (2, 1, t(4)), (3, 2, t(1))],
        "hub_id long, event_type int, occurred timestamp")
    got = {r.hub_id: (r.anchor.day, r.anchor_type) for r in R.billing_anchors(events).collect()}
    assert got == {1: (5, 4), 2: (2, 1)}


def test_best_pool_tie_goes_to_lowest_id(spark):
    pools = spark.createDataFrame(
        [(7, "a", "Shared", "eu", 5, "Enabled", "hub"), (3, "b", "Shared", "eu", 5, "Enabled", "hub"),
         (1, "c", "Shared", "eu", 9, "Disabled", "hub"), (2, "d", "Shared", "eu", 0, "Enabled", "hub")],
        "pool_id long, name string, pool_type string, region string, free int, state string, owner_type string")
    assert [r.pool_id for r in R.best_pool(pools).collect()] == [3]
