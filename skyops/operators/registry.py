"""Registry queries over hubs, their owners, events, capacity pools and allocations.

Lookups, listings, paging and billing reports expressed as joins, grouped
aggregates and ordered limits. Owners and pools are dimension tables of fixed
size; joins to them are left to Catalyst, which broadcasts them when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
execution re-checks it at run time) and uses a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyops.functions.time import MICROS_PER_DAY, utc_date

ACTIVATED = 1
BILLING = 4


def attach_owner(entities: DataFrame, owners: DataFrame, left_key: str = "owner_id",
                 right_key: str = "id", renames: dict[str, str] | None = None) -> DataFrame:
    """Inner join each entity to its parent row; entities with no parent drop out.

    ``renames`` maps parent columns to the names they take in the result.
    """
    picked = [F.col(right_key).alias("_parent_key")]
    picked += [F.col(c).alias(n) for c, n in (renames or {}).items()]
    parent = owners.select(*picked)
    joined = entities.join(parent, F.col(left_key) == F.col("_parent_key"), "inner")
    return joined.drop("_parent_key")


def list_entities(entities: DataFrame, owners: DataFrame, pools: DataFrame,
                  dead_states: tuple[str, ...] = ("Deleted", "Deleting")) -> DataFrame:
    """Live entities with their owner (required) and, when pooled, their pool's name."""
    live = entities.where(~F.col("state").isin(list(dead_states)))
    owned = attach_owner(live, owners, renames={"subscription_id": "subscription_id"})
    pool = pools.select(F.col("pool_id").alias("_pool_id"), F.col("name").alias("pool_name"))
    return (owned.join(pool, F.col("shared_pool_id") == F.col("_pool_id"), "left")
                 .drop("_pool_id"))


def select_members(df: DataFrame, members: DataFrame, key: str = "hub_id",
                   member_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` appears among ``members``; never duplicated (a semi join)."""
    mk = member_key or key
    return df.join(members.select(F.col(mk).alias("_member")),
                   F.col(key) == F.col("_member"), "left_semi")


def expired_allocations(allocations: DataFrame, pools: DataFrame, now: Column) -> DataFrame:
    """Allocations with a non-null expiry at or before ``now``, with pool name and region."""
    due = allocations.where(F.col("expiry").isNotNull() & (F.col("expiry") <= now))
    pool = pools.select(F.col("pool_id").alias("_pool_id"), F.col("name").alias("pool_name"),
                        F.col("region"))
    return due.join(pool, F.col("pool_id") == F.col("_pool_id"), "inner").drop("_pool_id")


def top_events(events: DataFrame, n: int, descending: bool = True,
               order: tuple[str, ...] = ("occurred", "event_id", "emitted")) -> DataFrame:
    """The first or last ``n`` distinct events by ``order``, ranked from 1.

    ``orderBy().limit()`` runs as a per-partition top-n followed by one merge of
    at most ``n`` rows per partition, so the whole table is never sorted.
    """
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    top = events.dropDuplicates().orderBy(*cols).limit(int(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*cols)))


def page_deleted(entities: DataFrame, before: Column, skip: int, n: int,
                 ts: str = "deleted", key: str = "hub_id") -> DataFrame:
    """One page of rows soft-deleted strictly before ``before``, ordered by time then key.

    ``position`` is the 1-based place in the full order. Only ``skip + n`` rows
    ever leave the per-partition top-n, however large the table.
    """
    order = [F.col(ts).asc(), F.col(key).asc()]
    dead = entities.where(F.col(ts).isNotNull() & (F.col(ts) < before))
    head = dead.orderBy(*order).limit(int(skip) + int(n))
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("position") > int(skip))


def page_after(df: DataFrame, key: str, last: int | None, n: int | None) -> DataFrame:
    """Keyset paging: rows with ``key > last`` in key order, at most ``n`` of them.

    A null cursor reads as 0; a null size returns every row after the cursor.
    """
    after = df.where(F.col(key) > F.lit(0 if last is None else int(last)))
    ordered = after.orderBy(F.col(key).asc())
    return ordered if n is None else ordered.limit(int(n))


def pending_notifications(events: DataFrame) -> DataFrame:
    """Distinct non-null partition keys (``detail1``) of billing events not yet notified."""
    return (events.where((F.col("event_type") == BILLING) & F.col("detail2").isNull()
                         & F.col("detail1").isNotNull())
                  .select("detail1").distinct())


def mark_notified(events: DataFrame, keys: DataFrame, receipt: str) -> DataFrame:
    """Set ``detail2 = receipt`` on every billing event whose ``detail1`` is among ``keys``.

    Only billing events take part in the join; the others -- whose ``detail1``
    holds a handful of property names and would pile onto few join keys -- go
    around it and are unioned back unchanged.
    """
    is_billing = F.coalesce(F.col("event_type") == BILLING, F.lit(False))
    billing = events.where(is_billing)
    others = events.where(~is_billing)
    flagged = keys.select(F.col("detail1").alias("_key")).distinct().withColumn("_hit", F.lit(True))
    marked = (billing.join(flagged, F.col("detail1") == F.col("_key"), "left")
                     .withColumn("detail2", F.when(F.col("_hit"), F.lit(receipt))
                                            .otherwise(F.col("detail2")))
                     .select(*events.columns))
    return marked.unionByName(others)


def billing_anchors(events: DataFrame) -> DataFrame:
    """Per entity: the last billing event time, else the first activation time.

    One grouped aggregate with partial aggregation, so a hub holding a large
    share of events reaches its reducer as one row per map task.
    """
    t = F.col("event_type")
    agg = events.groupBy("hub_id").agg(
        F.max(F.when(t == BILLING, F.col("occurred"))).alias("_billed"),
        F.min(F.when(t == ACTIVATED, F.col("occurred"))).alias("_activated"))
    return agg.select(
        "hub_id",
        F.coalesce("_billed", "_activated").alias("anchor"),
        F.when(F.col("_billed").isNotNull(), F.lit(BILLING))
         .when(F.col("_activated").isNotNull(), F.lit(ACTIVATED)).cast("int").alias("anchor_type"),
    ).where(F.col("anchor").isNotNull())


def unbilled_periods(entities: DataFrame, events: DataFrame, owners: DataFrame,
                     cutoff: Column) -> DataFrame:
    """Unpooled entities, deleted ones included, whose billing anchor is before ``cutoff``."""
    anchors = billing_anchors(events).where(F.col("anchor") < cutoff)
    unpooled = entities.where(F.col("shared_pool_id").isNull()).select("hub_id", "name", "owner_id")
    owned = attach_owner(unpooled, owners, renames={"subscription_id": "subscription_id"})
    return owned.join(anchors, "hub_id", "inner")


def best_pool(pools: DataFrame, owner_type: str = "hub", by: tuple[str, ...] = ("pool_type", "region"),
              only: list[str] | None = None, exclude: list[str] | None = None) -> DataFrame:
    """Per ``by`` group the enabled pool with most free capacity above 0; ties to the lowest id.

    ``only`` and ``exclude`` restrict the candidates by pool name.
    """
    cand = pools.where((F.col("owner_type") == owner_type) & (F.col("state") == "Enabled")
                       & (F.col("free") > 0))
    if only:
        cand = cand.where(F.col("name").isin(list(only)))
    if exclude:
        cand = cand.where(~F.col("name").isin(list(exclude)))
    w = Window.partitionBy(*by).orderBy(F.col("free").desc(), F.col("pool_id").asc())
    return cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def unit_hours(events: DataFrame, until: Column) -> DataFrame:
    """Units times hours to bill per hub and UTC month, from the log of capacity changes and deletions.

    An update or scaling event of the property ``units`` sets a hub's units, a
    deletion sets them to 0; of several at one instant the greatest event id
    counts. A setting holds until the next one, at most until ``until``. Columns:
    ``hub_id``, ``month``, ``unit_hours`` (above 0) and ``peak_units``.

    Settings are put in order within a month only. What a month ends with is
    carried into the following ones, so no task holds a hub's whole history.
    """
    number = F.when(F.col("event_type").isin(2, 8) & (F.col("detail1") == "units") & F.col("detail2").rlike("^[0-9]{1,9}$"),
                    F.col("detail2").try_cast("int")).when(F.col("event_type") == 16, F.lit(0))
    month = F.trunc(utc_date("occurred"), "month").alias("month")
    settings = (events.select("hub_id", month, F.unix_micros("occurred").alias("start"), "event_id", number.alias("units"))
                .where(F.col("units").isNotNull() & (F.col("start") < F.unix_micros(until)))
                .groupBy("hub_id", "month", "start").agg(F.max(F.struct("event_id", "units"))["units"].alias("units")))

    def midnight(day: Column) -> Column:
        return F.unix_date(day).cast("long") * MICROS_PER_DAY

    end = F.least(midnight(F.add_months("month", 1)), F.unix_micros(until))
    in_order = Window.partitionBy("hub_id", "month").orderBy("start")
    within = settings.select("hub_id", "month", "units", (F.coalesce(F.lead("start").over(in_order), end) - F.col("start")).alias("micros"))
    months = settings.groupBy("hub_id", "month").agg(F.min("start").alias("first"), F.max_by("units", "start").alias("units"))
    by_month = Window.partitionBy("hub_id").orderBy("month")
    last = F.trunc(utc_date(F.timestamp_micros(F.unix_micros(until) - 1)), "month")
    following = months.select("hub_id", "units", F.add_months("month", 1).alias("_from"), F.lead("month").over(by_month).alias("_next"),
                              F.lead("first").over(by_month).alias("_first"))
    following = following.withColumn("_to", F.coalesce("_next", last)).where("_from <= _to")
    carried = following.withColumn("month", F.explode(F.sequence("_from", "_to", F.make_ym_interval(months=F.lit(1)))))
    carried = carried.select("hub_id", "month", "units", (F.when(F.col("month") == F.col("_next"), F.col("_first"))
                                                          .otherwise(end) - midnight(F.col("month"))).alias("micros"))
    used = within.union(carried).where("units > 0 and micros > 0")
    return used.groupBy("hub_id", "month").agg((F.sum(F.col("units") * F.col("micros").cast("double")) / 3.6e9).alias("unit_hours"),
                                               F.max("units").alias("peak_units"))
