"""Registry reports over ``hubs``, ``hub_events``, ``subscriptions``,
``capacity_pools`` and ``allocations``.

Each function is one report of the hub registry: optional-filter lookups,
text search, owner and pool listings, paging, expiry and billing reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions.time import ts_literal
from skyops.operators import measure as M
from skyops.operators import registry as R
from skyops.operators import search as S
from skyops.session import read_table, run_dir

HUB_COLUMNS = ["hub_id", "name", "owner_id", "state"]


def lookup_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hubs of owner 1 in region westus; the sku and state filters are not supplied."""
    hubs = read_table(spark, tables_dir, "hubs")
    found = S.filter_optional(hubs, owner_id=1, region="westus", sku=None, state=None)
    return found.select("hub_id", "name", "owner_id", "state", "region", "sku")


LOOKUP_HUBS_SQL = """
SELECT hub_id, name, owner_id, state, region, sku FROM hubs
WHERE owner_id = 1 AND region = 'westus'
"""


def search_hub_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-deleted hubs whose name or description contains 'fleet' literally."""
    hubs = read_table(spark, tables_dir, "hubs")
    found = S.search_text(hubs, ["name", "description"], "fleet", live=F.col("state") != "Deleted")
    return found.select(*HUB_COLUMNS)


HUB_TEXT_SQL = """
SELECT hub_id, name, owner_id, state FROM hubs
WHERE state <> 'Deleted'
  AND (coalesce(strpos(name, 'fleet') > 0, false) OR coalesce(strpos(description, 'fleet') > 0, false))
"""


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activation or billing events (mask 5) of every hub in the first week of October."""
    events = read_table(spark, tables_dir, "hub_events")
    picked = S.filter_events(events, ts_literal("2025-10-01T00:00:00Z"),
                             ts_literal("2025-10-07T23:59:59Z"), 5)
    return picked.select("event_id", "hub_id", "occurred", "event_type", "detail1")


FILTER_EVENTS_SQL = """
SELECT event_id, hub_id, occurred, event_type, detail1 FROM hub_events
WHERE occurred BETWEEN TIMESTAMPTZ '2025-10-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-07 23:59:59+00'
  AND (event_type & 5) <> 0
"""


def hubs_with_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hub with its owning subscription's id and state."""
    hubs = read_table(spark, tables_dir, "hubs").select(*HUB_COLUMNS)
    subs = read_table(spark, tables_dir, "subscriptions")
    return R.attach_owner(hubs, subs, renames={"subscription_id": "subscription_id",
                                               "state": "owner_state"})


HUBS_WITH_OWNER_SQL = """
SELECT h.hub_id, h.name, h.owner_id, h.state, s.subscription_id, s.state AS owner_state
FROM hubs h JOIN subscriptions s ON h.owner_id = s.id
"""


def list_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hubs with their owner's subscription id and, when pooled, the pool name."""
    hubs = read_table(spark, tables_dir, "hubs").select(*HUB_COLUMNS, "shared_pool_id")
    listed = R.list_entities(hubs, read_table(spark, tables_dir, "subscriptions"),
                             read_table(spark, tables_dir, "capacity_pools"))
    return listed.select(*HUB_COLUMNS, "subscription_id", "shared_pool_id", "pool_name")


LIST_HUBS_SQL = """
SELECT h.hub_id, h.name, h.owner_id, h.state, s.subscription_id, h.shared_pool_id, p.name AS pool_name
FROM hubs h JOIN subscriptions s ON h.owner_id = s.id
LEFT JOIN capacity_pools p ON h.shared_pool_id = p.pool_id
WHERE h.state NOT IN ('Deleted', 'Deleting')
"""


def select_pool_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hubs holding at least one allocation in pool 5, each once."""
    hubs = read_table(spark, tables_dir, "hubs").select(*HUB_COLUMNS)
    allocs = read_table(spark, tables_dir, "allocations").where(F.col("pool_id") == 5)
    return R.select_members(hubs, allocs, "hub_id")


POOL_MEMBERS_SQL = """
SELECT hub_id, name, owner_id, state FROM hubs
WHERE hub_id IN (SELECT hub_id FROM allocations WHERE pool_id = 5 AND hub_id IS NOT NULL)
"""


def expired_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocations expired at 2025-10-15T00:00Z with their pool's name and region."""
    allocs = read_table(spark, tables_dir, "allocations")
    pools = read_table(spark, tables_dir, "capacity_pools")
    out = R.expired_allocations(allocs, pools, ts_literal("2025-10-15T00:00:00Z"))
    return out.select("resource_name", "pool_id", "expiry", "pool_name", "region")


EXPIRED_ALLOCATIONS_SQL = """
SELECT a.resource_name, a.pool_id, a.expiry, p.name AS pool_name, p.region
FROM allocations a JOIN capacity_pools p ON a.pool_id = p.pool_id
WHERE a.expiry IS NOT NULL AND a.expiry <= TIMESTAMPTZ '2025-10-15 00:00:00+00'
"""


def page_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows 21 to 70 of the hubs deleted before 2025-10-15, by deletion time then id."""
    hubs = read_table(spark, tables_dir, "hubs")
    page = R.page_deleted(hubs, ts_literal("2025-10-15T00:00:00Z"), skip=20, n=50)
    return page.select("position", "hub_id", "deleted")


PAGE_DELETED_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY deleted, hub_id) AS INTEGER) AS position, hub_id, deleted
  FROM hubs WHERE deleted IS NOT NULL AND deleted < TIMESTAMPTZ '2025-10-15 00:00:00+00')
WHERE position BETWEEN 21 AND 70
"""


def page_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first page of 1,000 hubs from a null cursor, by hub id."""
    hubs = read_table(spark, tables_dir, "hubs").select("hub_id", "name")
    return R.page_after(hubs, "hub_id", None, 1000)


PAGE_AFTER_SQL = """
SELECT hub_id, name FROM hubs WHERE hub_id > 0 ORDER BY hub_id LIMIT 1000
"""


def unbilled_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpooled hubs whose billing anchor lies before 2025-10-20T00:00Z."""
    out = R.unbilled_periods(read_table(spark, tables_dir, "hubs"),
                             read_table(spark, tables_dir, "hub_events"),
                             read_table(spark, tables_dir, "subscriptions"),
                             ts_literal("2025-10-20T00:00:00Z"))
    return out.select("hub_id", "name", "subscription_id", "anchor", "anchor_type")


UNBILLED_PERIODS_SQL = """
WITH a AS (
  SELECT hub_id, max(occurred) FILTER (WHERE event_type = 4) AS billed,
         min(occurred) FILTER (WHERE event_type = 1) AS activated
  FROM hub_events GROUP BY hub_id)
SELECT h.hub_id, h.name, s.subscription_id, coalesce(a.billed, a.activated) AS anchor,
       CAST(CASE WHEN a.billed IS NOT NULL THEN 4 ELSE 1 END AS INTEGER) AS anchor_type
FROM hubs h JOIN a ON h.hub_id = a.hub_id JOIN subscriptions s ON h.owner_id = s.id
WHERE h.shared_pool_id IS NULL AND coalesce(a.billed, a.activated) < TIMESTAMPTZ '2025-10-20 00:00:00+00'
"""


def pending_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing partition keys awaiting notification; writes the event table with them marked.

    The marked table goes to a fresh folder below the shared checkpoint folder.
    The returned keys are those that were marked.
    """
    events = read_table(spark, tables_dir, "hub_events")
    keys = R.pending_notifications(events)
    out = run_dir(spark, "hub_events_notified")
    R.mark_notified(events, keys, receipt=f"notified:{out.rsplit('/', 1)[-1]}").write.parquet(out)
    return keys


PENDING_NOTIFICATIONS_SQL = """
SELECT DISTINCT detail1 FROM hub_events
WHERE event_type = 4 AND detail2 IS NULL AND detail1 IS NOT NULL
"""


def best_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pool type and region, the enabled hub pool with the most free capacity."""
    pools = read_table(spark, tables_dir, "capacity_pools")
    return R.best_pool(pools).select("pool_type", "region", "pool_id", "free")


BEST_POOL_SQL = """
SELECT pool_type, region, pool_id, free FROM (
  SELECT *, row_number() OVER (PARTITION BY pool_type, region ORDER BY free DESC, pool_id) AS rn
  FROM capacity_pools WHERE owner_type = 'hub' AND state = 'Enabled' AND free > 0)
WHERE rn = 1
"""


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids that occur in more than one row of ``hub_events``."""
    events = read_table(spark, tables_dir, "hub_events")
    return M.duplicate_keys(events, ["event_id"])


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS occurrences FROM hub_events GROUP BY event_id HAVING count(*) > 1
"""


def locked_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocations currently held: rows whose holder and expiry are both set.

    The allocation table stands for the settings table of the registry: an
    allocation is held by its hub until its expiry.
    """
    allocs = read_table(spark, tables_dir, "allocations")
    return S.filter_present(allocs, ["hub_id", "expiry"]).select(
        "resource_name", "hub_id", "pool_id", "state", "expiry")


LOCKED_ROWS_SQL = """
SELECT resource_name, hub_id, pool_id, state, expiry FROM allocations
WHERE hub_id IS NOT NULL AND expiry IS NOT NULL
"""


def hub_unit_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-hours to bill per hub and month up to the end of October 2025."""
    return R.unit_hours(read_table(spark, tables_dir, "hub_events"), ts_literal("2025-11-01T00:00:00Z"))


HUB_UNIT_HOURS_SQL = """
WITH e AS (SELECT hub_id, event_id, occurred,
                  CASE WHEN event_type IN (2, 8) AND detail1 = 'units' AND regexp_full_match(detail2, '[0-9]{1,9}')
                       THEN CAST(detail2 AS INTEGER) WHEN event_type = 16 THEN 0 END AS units
           FROM hub_events WHERE occurred < TIMESTAMPTZ '2025-11-01 00:00:00+00'),
s AS (SELECT hub_id, occurred, arg_max(units, event_id) AS units FROM e WHERE units IS NOT NULL GROUP BY 1, 2),
i AS (SELECT *, coalesce(lead(occurred) OVER (PARTITION BY hub_id ORDER BY occurred),
                         TIMESTAMPTZ '2025-11-01 00:00:00+00') AS stop FROM s),
m AS (SELECT *, unnest(generate_series(date_trunc('month', occurred), stop, INTERVAL 1 MONTH)) AS month FROM i WHERE units > 0),
h AS (SELECT hub_id, month, units,
             epoch_us(least(stop, month + INTERVAL 1 MONTH)) - epoch_us(greatest(occurred, month)) AS us FROM m)
SELECT hub_id, CAST(month AS DATE) AS month, sum(units * us / 3.6e9) AS unit_hours, max(units) AS peak_units
FROM h WHERE us > 0 GROUP BY 1, 2
"""
