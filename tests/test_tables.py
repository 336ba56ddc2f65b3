import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyops.operators import tables as T
from skyops.plans import tables as P
from tests.compare import assert_same, duck, rows_of


def now():
    return F.lit("2025-10-15T00:00:00Z").cast("timestamp")


def test_evolve_and_backfill_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(P.evolve_and_backfill(spark, tables), duck(tables), P.EVOLVE_AND_BACKFILL_SQL)


def _snapshot(spark):
    return spark.createDataFrame([(1, 10, "a", 1), (2, 20, "b", 1), (3, 30, "c", 1)],
                                 "hub_id long, units int, sku string, version long")


def _changes(spark):
    return spark.createDataFrame([(2, 21, None, 1, 1), (2, 22, None, 1, 2), (9, 90, "z", 5, 1)],
                                 "hub_id long, units int, sku string, version long, seq int")


def test_upsert_highest_seq_wins_and_null_overwrites(spark):
    out = {r.hub_id: (r.units, r.sku, r.version) for r in
           T.upsert(_snapshot(spark), _changes(spark), ["hub_id"], ["units", "sku"]).collect()}
    assert out == {1: (10, "a", 1), 2: (22, None, 1), 3: (30, "c", 1), 9: (90, "z", 5)}


def test_upsert_is_idempotent(spark):
    once = T.upsert(_snapshot(spark), _changes(spark), ["hub_id"], ["units", "sku"])
    twice = T.upsert(once, _changes(spark), ["hub_id"], ["units", "sku"])
    assert rows_of(once.collect()) == rows_of(twice.collect())


def test_patch_keeps_old_value_on_null_and_rejects_unknown(spark):
    patched, rejects = T.patch_rows(_snapshot(spark), _changes(spark), ["hub_id"], ["units", "sku"])
    assert {r.hub_id: (r.units, r.sku) for r in patched.collect()} == {1: (10, "a"), 2: (22, "b"), 3: (30, "c")}
    assert [(r.hub_id, r.reject_reason) for r in rejects.collect()] == [(9, "not_found")]


def test_resize_worked_example(spark):
    pools = spark.createDataFrame([(1, 10, 3), (2, 10, 3), (3, None, 3)], "pool_id long, max_capacity int, free int")
    changes = spark.createDataFrame([(1, 7), (2, 6), (3, 5)], "pool_id long, new_max int")
    got = {r.pool_id: (r.max_capacity, r.free, r.status) for r in T.resize_pools(pools, changes).collect()}
    assert got == {1: (7, 0, "resized"), 2: (10, 3, "negative"), 3: (None, 3, "null_max")}


def _brute_assign(free, n):
    left = dict(free)
    out = []
    for _ in range(n):
        cand = [p for p in sorted(left) if left[p] > 0]
        if not cand:
            out.append(None)
            continue
        best = max(cand, key=lambda p: (left[p], -p))
        left[best] -= 1
        out.append(best)
    return out


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(0, 6), min_size=1, max_size=5), st.integers(0, 25))
def test_assign_matches_one_unit_at_a_time(spark, free, n):
    pools = spark.createDataFrame(list(free.items()), "pool_id long, free int")
    requests = spark.createDataFrame([(i,) for i in range(100, 100 + n)], "hub_id long")
    total = sum(v for v in free.values() if v > 0)
    got = {r.hub_id: r.pool_id for r in T.assign_capacity(requests, pools, total, now()).collect()}
    want = _brute_assign(free, n)
    assert [got[100 + i] for i in range(n)] == want
    # capacity is conserved: what is taken plus what is left equals what there was
    left = {r.pool_id: r.free for r in T.take_capacity(pools, T.assign_capacity(requests, pools, total, now())).collect()}
    assert sum(left.values()) + sum(1 for p in want if p is not None) == sum(free.values())


def test_transition_rules(spark):
    t = dt.datetime(2025, 10, 1)
    allocs = spark.createDataFrame([("a", 1, "Deleting", t), ("b", 2, "Committed", None), ("c", 1, "Created", None)],
                                   "resource_name string, pool_id long, state string, expiry timestamp")
    pools = spark.createDataFrame([(1, "Shared"), (2, "ScaleUnit")], "pool_id long, pool_type string")
    changes = spark.createDataFrame([("a", "Deleting"), ("b", "Deleting"), ("c", "Restoring")],
                                    "resource_name string, new_state string")
    got = {r.resource_name: r for r in T.transition_state(allocs, pools, changes, now(), 60).collect()}
    assert not got["a"].changed and got["a"].state == "Deleting" and got["a"].expiry == t
    assert got["b"].changed and got["b"].expiry.astimezone(dt.timezone.utc).hour == 0
    assert got["c"].state == "Restoring" and got["c"].expiry.astimezone(dt.timezone.utc).hour == 1


def test_a_small_change_rewrites_only_its_buckets(spark, tmp_path):
    rows = spark.createDataFrame([(i, i, "a", 1) for i in range(200)], "hub_id long, units int, sku string, version long")
    folder = tmp_path / "hubs"
    T.write_buckets(rows, str(folder), ["hub_id"], buckets=16)
    before = {f for f in folder.rglob("*.parquet")}
    changes = spark.createDataFrame([(7, 70, None, 1, 1), (500, 5, "n", 1, 1)], "hub_id long, units int, sku string, version long, seq int")
    for _ in range(2):  # repeating the changes alters nothing
        T.upsert_buckets(spark, str(folder), changes, ["hub_id"], ["units", "sku"], buckets=16)
        table = spark.read.parquet(str(folder))
        got = {r.hub_id: (r.units, r.sku) for r in table.collect()}
        assert got == {i: (i, "a") for i in range(200)} | {7: (70, None), 500: (5, "n")} and table.count() == 201
        touched = {f.parent for f in before ^ set(folder.rglob("*.parquet"))}
        assert {f.name for f in touched} == {f"bucket={r.bucket}" for r in table.where("hub_id in (7, 500)").collect()}


def test_rows_are_numbered_in_order_over_all_ranges(spark):
    rows = spark.createDataFrame([(i * 37 % 1000, "x") for i in range(1000)], "k int, v string").repartition(7)
    got = T.number_rows(rows, ["k"], "number").collect()
    assert sorted((r.k, r.number) for r in got) == [(i, i + 1) for i in range(1000)]


def test_versioned_changes_worked_example(spark):
    hubs = spark.createDataFrame([(1, 10, 3, "Active"), (2, 20, 5, "Active"), (3, 30, 1, "Deleted"), (4, 40, 2, "Active")],
                                 "hub_id long, units int, version long, state string")
    changes = spark.createDataFrame([(1, 11, 3), (2, 21, 4), (3, 31, 1), (4, 41, None), (9, 91, 1)],
                                    "hub_id long, units int, expected_version long")
    outcomes = T.apply_versioned(hubs, changes, ["hub_id"], ["units"])
    assert sorted(tuple(r) for r in outcomes.collect()) == [
        (1, "applied", 11, 4), (2, "stale", 20, 5), (3, "stale", 30, 1), (4, "applied", 41, 3), (9, "missing", 91, None)]
    after = T.apply_outcomes(hubs, outcomes, ["hub_id"], ["units"])
    assert sorted(tuple(r) for r in after.collect()) == [
        (1, 11, 4, "Active"), (2, 20, 5, "Active"), (3, 30, 1, "Deleted"), (4, 41, 3, "Active")]


def test_checked_deletes_worked_example(spark):
    hubs = spark.createDataFrame([(1, 1), (2, 1), (3, 7), (4, 1)], "hub_id long, version long")
    requests = spark.createDataFrame([(1, 1), (2, 1), (3, 6), (9, 1)], "hub_id long, expected_version long")
    blockers = spark.createDataFrame([(2,), (2,)], "hub_id long")
    events = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "hub_id long, e string")
    outcomes = T.delete_checked(hubs, requests, blockers, events)
    assert sorted(tuple(r) for r in outcomes.collect()) == [(1, "deleted", 2), (2, "blocked", 0), (3, "stale", 0), (9, "missing", 0)]
    assert sorted(r.hub_id for r in T.without_deleted(hubs, outcomes).collect()) == [2, 3, 4]
    assert sorted(r.e for r in T.without_deleted(events, outcomes).collect()) == ["c", "d"]


def test_released_units_return_to_their_pools(spark):
    allocations = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", 1)], "resource_name string, pool_id long")
    pools = spark.createDataFrame([(1, 0), (2, 5), (3, 9)], "pool_id long, free int")
    names = spark.createDataFrame([("a",), ("b",), ("b",), ("unknown",)], "resource_name string")
    after, left = T.release_capacity(allocations, pools, names)
    assert sorted((r.pool_id, r.free, r.released) for r in after.collect()) == [(1, 2, 2), (2, 5, 0), (3, 9, 0)]
    assert sorted(r.resource_name for r in left.collect()) == ["c", "d"]
