"""Batch changes to registry tables: upserts, patches, versioned updates,
checked inserts and deletes, state transitions and capacity bookkeeping.

Each operation takes a snapshot and a table of changes and returns the new
snapshot (or a per-change outcome); nothing is changed in place. Storage is
plain Parquet, so a new snapshot is written to a new path. Several changes to
one key are reduced to the one with the highest ``seq`` by a grouped
``max_by``, which aggregates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyops.session import run_dir


def latest_change(changes: DataFrame, keys: Sequence[str], seq: str = "seq") -> DataFrame:
    """One change per key: the one with the highest ``seq``."""
    others = [c for c in changes.columns if c not in keys]
    picked = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(seq)).alias("_c"))
    return picked.select(*keys, "_c.*")


def _joined(target: DataFrame, changes: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    c = changes.select(*[F.col(x).alias(f"c_{x}") for x in changes.columns], F.lit(True).alias("_in_c"))
    cond = None
    for k in keys:
        e = F.col(f"t_{k}") == F.col(f"c_{k}")
        cond = e if cond is None else cond & e
    return t.join(c, cond, how)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], update: Sequence[str],
           seq: str = "seq") -> DataFrame:
    """Update matching rows and insert the rest; a null in an updated column overwrites.

    Matched rows take ``update`` columns from the change and keep the others;
    unmatched changes are inserted as they are (they carry every column).
    Applying the same changes twice gives the same table.
    """
    latest = latest_change(changes, keys, seq).drop(seq) if seq in changes.columns else changes
    j = _joined(target, latest, keys, "full_outer")
    in_t, in_c = F.coalesce(F.col("_in_t"), F.lit(False)), F.coalesce(F.col("_in_c"), F.lit(False))
    types = {f.name: f.dataType for f in target.schema.fields}

    def change(c: str) -> Column:
        return F.col(f"c_{c}") if c in latest.columns else F.lit(None).cast(types[c])

    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t_{c}"), F.col(f"c_{c}")).alias(c))
        elif c in update:
            out.append(F.when(in_c, change(c)).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(change(c)).alias(c))
    return j.select(*out)


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int = 64) -> None:
    """Store a snapshot in folders by a hash of its keys, for :func:`upsert_buckets`."""
    placed = df.withColumn("bucket", _bucket(keys, buckets))
    placed.repartition(buckets, "bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def upsert_buckets(spark: SparkSession, path: str, changes: DataFrame, keys: Sequence[str], update: Sequence[str],
                   buckets: int = 64, seq: str = "seq") -> None:
    """Apply changes to a snapshot stored by :func:`write_buckets`, rewriting only the buckets that they touch.

    Rows change as in :func:`upsert`, so a run that was broken off is simply
    repeated. ``buckets`` is the number that the snapshot was written with.
    """
    touched = [r.bucket for r in changes.select(_bucket(keys, buckets).alias("bucket")).distinct().collect()]
    stored = spark.read.parquet(path).where(F.col("bucket").isin(touched)).drop("bucket")
    write_buckets(upsert(stored, changes, keys, update, seq), path, keys, buckets)


def patch_rows(target: DataFrame, changes: DataFrame, keys: Sequence[str], update: Sequence[str],
               seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Patch matching rows -- a null field keeps the old value -- and reject changes for unknown keys.

    Returns ``(new_snapshot, rejects)``; rejects carry ``reject_reason = 'not_found'``.
    """
    latest = latest_change(changes, keys, seq).drop(seq) if seq in changes.columns else changes
    j = _joined(target, latest, keys, "left")
    patched = j.select(*[
        (F.coalesce(F.col(f"c_{c}"), F.col(f"t_{c}")) if c in update else F.col(f"t_{c}")).alias(c)
        for c in target.columns])
    rejects = (latest.join(target.select(*keys), list(keys), "left_anti")
                     .withColumn("reject_reason", F.lit("not_found")))
    return patched, rejects


def apply_versioned(target: DataFrame, changes: DataFrame, keys: Sequence[str], update: Sequence[str],
                    expected: str = "expected_version", version: str = "version",
                    deleted: Column | None = None) -> DataFrame:
    """Outcome of each versioned change.

    A change applies when its expected version is null or equals the row's
    version and the row is not deleted; the updated columns change and the
    version rises by one. ``status`` is ``applied``, ``stale`` (version differs
    or row deleted) or ``missing`` (no such row). Applied rows show their new
    values, stale rows their current ones, missing rows the change's.
    """
    j = _joined(target, changes, keys, "right")
    is_deleted = deleted if deleted is not None else F.col("t_state") == F.lit("Deleted")
    exp = F.col(f"c_{expected}")
    matches = exp.isNull() | (exp == F.col(f"t_{version}"))
    status = (F.when(F.col("_in_t").isNull(), F.lit("missing"))
               .when(matches & ~F.coalesce(is_deleted, F.lit(False)), F.lit("applied"))
               .otherwise(F.lit("stale")))
    j = j.withColumn("status", status)
    out = [F.col(f"c_{k}").alias(k) for k in keys] + [F.col("status")]
    for c in update:
        out.append(F.when(F.col("status") == "stale", F.col(f"t_{c}")).otherwise(F.col(f"c_{c}")).alias(c))
    out.append(F.when(F.col("status") == "applied", F.col(f"t_{version}") + 1)
                .otherwise(F.col(f"t_{version}")).alias(version))
    return j.select(*out)


def apply_outcomes(target: DataFrame, outcomes: DataFrame, keys: Sequence[str], update: Sequence[str],
                   version: str = "version") -> DataFrame:
    """The snapshot after the ``applied`` outcomes of :func:`apply_versioned`."""
    applied = outcomes.where(F.col("status") == "applied").drop("status")
    return upsert(target, applied.join(target.select(*keys), list(keys), "left_semi"),
                  keys, [*update, version], seq="_none")


def insert_checked(target: DataFrame, rows: DataFrame, owners: DataFrame, owner_key: str = "subscription_id",
                   name: str = "name", live: Column | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Resolve each requested row's owner and decide whether it can be inserted.

    The owner is matched on ``owner_key`` ignoring case (the lowest id wins if
    several differ only in case). ``status`` is ``missing_owner`` first, then
    ``duplicate_name`` when a live row, or an earlier request with an owner, has
    the same name ignoring case, else ``inserted``. Requests come in the order of
    ``order``, then name and owner.
    """
    own = owners.groupBy(F.lower(F.col(owner_key)).alias("_okey")).agg(F.min("id").alias("owner_id"))
    taken = (target.where(live if live is not None else F.col("state") != "Deleted")
                   .select(F.lower(F.col(name)).alias("_lname")).distinct().withColumn("_taken", F.lit(True)))
    r = rows.join(own, F.lower(F.col(owner_key)) == F.col("_okey"), "left")
    r = r.join(taken, F.lower(F.col(name)) == F.col("_lname"), "left")
    turn = F.row_number().over(Window.partitionBy(F.lower(F.col(name)), F.col("owner_id").isNull())
                               .orderBy(*order, name, owner_key))
    r = r.withColumn("_taken", F.col("_taken").isNotNull() | (turn > 1))
    status = (F.when(F.col("owner_id").isNull(), F.lit("missing_owner"))
               .when(F.col("_taken"), F.lit("duplicate_name")).otherwise(F.lit("inserted")))
    return r.select(*rows.columns, "owner_id", status.alias("status"))


def delete_checked(target: DataFrame, requests: DataFrame, blockers: DataFrame, children: DataFrame,
                   key: str = "hub_id", version: str = "version", expected: str = "expected_version") -> DataFrame:
    """Decide each delete request: ``key``, ``status`` and ``events_removed``.

    ``blocked`` when a blocker row references the key, ``stale`` when the
    version differs, ``missing`` when there is no such row, else ``deleted``
    with ``events_removed`` counting its child rows. Store the outcomes, then
    give them to :func:`without_deleted` for the rows and the children.
    """
    blocked = blockers.select(F.col(key).alias("_bk")).distinct().withColumn("_blocked", F.lit(True))
    child_counts = children.groupBy(F.col(key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    r = (requests.join(target.select(F.col(key).alias("_tk"), F.col(version).alias("_tv")),
                       F.col(key) == F.col("_tk"), "left")
                 .join(blocked, F.col(key) == F.col("_bk"), "left")
                 .join(child_counts, F.col(key) == F.col("_ck"), "left"))
    status = (F.when(F.col("_tk").isNull(), F.lit("missing"))
               .when(F.col("_blocked"), F.lit("blocked"))
               .when(~F.col(expected).eqNullSafe(F.col("_tv")), F.lit("stale"))
               .otherwise(F.lit("deleted")))
    return r.select(key, status.alias("status"),
                    F.when(status == "deleted", F.coalesce(F.col("_n"), F.lit(0)))
                     .otherwise(F.lit(0)).cast("bigint").alias("events_removed"))


def without_deleted(rows: DataFrame, outcomes: DataFrame, key: str = "hub_id") -> DataFrame:
    """Rows, or children, whose key no outcome of :func:`delete_checked` deleted."""
    return rows.join(outcomes.where(F.col("status") == "deleted").select(key), key, "left_anti")


def transition_state(allocations: DataFrame, pools: DataFrame, changes: DataFrame, now: Column,
                     buffer_minutes: int = 60, new_state: str = "new_state") -> DataFrame:
    """Move allocation states and set expiry; the first matching rule wins.

    Unchanged when already ``Deleting`` and asked to delete; ``now`` for a
    deletion in a ``ScaleUnit`` pool; ``now + buffer`` for ``Deleting`` or
    ``Restoring``; otherwise null. ``changed`` tells whether the row moved.
    """
    kinds = pools.select(F.col("pool_id").alias("_pid"), F.col("pool_type"))
    j = (allocations.join(changes.select("resource_name", new_state), "resource_name", "left")
                    .join(kinds, F.col("pool_id") == F.col("_pid"), "left"))
    target = F.col(new_state)
    keep = target.isNull() | ((F.col("state") == "Deleting") & (target == "Deleting"))
    later = F.timestamp_micros(F.unix_micros(now) + F.lit(int(buffer_minutes) * 60_000_000))
    expiry = (F.when((target == "Deleting") & (F.col("pool_type") == "ScaleUnit"), now)
               .when(target.isin("Deleting", "Restoring"), later))
    return j.select(*[
        (F.when(keep, F.col(c)).otherwise(target if c == "state" else expiry) if c in ("state", "expiry")
         else F.col(c)).alias(c) for c in allocations.columns
    ], (~keep).alias("changed"))


def append_events(events: DataFrame, now: Column, emitted: str = "emitted") -> DataFrame:
    """A batch of events stamped with the emission time."""
    return events.withColumn(emitted, now)


def evolve_and_backfill(df: DataFrame, new_columns: Mapping[str, tuple[str, object]],
                        rules: Sequence[tuple[Column, str, Column]]) -> DataFrame:
    """Add missing columns with defaults, then run conditional updates in order.

    ``new_columns`` maps a name to ``(type, default)``; each rule is
    ``(condition, column, value)`` and sees the result of the rules before it.
    """
    out = df
    for name, (dtype, default) in new_columns.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(default).cast(dtype))
    for cond, col, value in rules:
        out = out.withColumn(col, F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.col(col)))
    return out


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Rows numbered from 1 by ``order``, without bringing them together in one task.

    Ranges of the order are written to the shared folder, one for each task.
    Each range is numbered by itself, after the rows of all ranges before it.
    """
    path = run_dir(df.sparkSession, "numbered")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = df.sparkSession.read.schema(StructType([*df.schema.fields]).add("_range", "integer")).parquet(path)
    counts = stored.groupBy("_range").agg(F.count("*").alias("_n"))  # one row for each range
    before = counts.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return stored.join(before, "_range").withColumn(name, F.col("_before") + within).drop("_range", "_before")


def capacity_slots(pools: DataFrame, limit: int) -> DataFrame:
    """Free units as slots in the order they are taken: most free left first, ties to the lowest id.

    Taking one unit at a time from the pool with most left visits the pairs
    ``(pool, level)`` for ``level = free .. 1`` in order of level descending,
    then pool id. Only the top ``limit`` levels of each pool can be reached.
    """
    lo = F.greatest(F.col("free") - F.lit(int(limit)) + 1, F.lit(1))
    levels = pools.where(F.col("free") > 0).select(
        "pool_id", F.explode(F.sequence(-F.col("free"), -lo)).alias("level"))
    return number_rows(levels, ["level", "pool_id"], "slot")


def assign_capacity(requests: DataFrame, pools: DataFrame, total_free: int, now: Column,
                    key: str = "hub_id", expiry_minutes: int = 60) -> DataFrame:
    """Give each request, in key order, the next free slot; requests beyond the free total are rejected.

    Requests and free units are numbered range by range and joined on their
    number, so neither passes through one task. Expiry is ``now`` plus
    ``expiry_minutes``.
    """
    expiry = F.timestamp_micros(F.unix_micros(now) + F.lit(int(expiry_minutes) * 60_000_000))
    slots = capacity_slots(pools, max(int(total_free), 1))
    served = number_rows(requests.select(key), [key], "slot").join(slots, "slot", "left")
    return served.select(key, "pool_id", F.when(F.col("pool_id").isNull(), F.lit("rejected")).otherwise(
        F.lit("assigned")).alias("status"), expiry.alias("expiry"))


def take_capacity(pools: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pools with their free count lowered by the units assigned from them."""
    used = assignments.where(F.col("pool_id").isNotNull()).groupBy("pool_id").agg(F.count(F.lit(1)).alias("_used"))
    return (pools.join(used, "pool_id", "left")
                 .withColumn("free", (F.col("free") - F.coalesce(F.col("_used"), F.lit(0))).cast("int"))
                 .drop("_used"))


def release_capacity(allocations: DataFrame, pools: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the named allocations and give one unit each back to their pools.

    Returns ``(pools_with_released, remaining_allocations)``; ``released``
    counts the units returned to each pool (0 when none).
    """
    named = names.select("resource_name").distinct()
    released = allocations.join(named, "resource_name", "left_semi")
    per_pool = released.groupBy("pool_id").agg(F.count(F.lit(1)).alias("released"))
    out = (pools.join(per_pool, "pool_id", "left")
                .withColumn("released", F.coalesce(F.col("released"), F.lit(0)).cast("bigint"))
                .withColumn("free", (F.col("free") + F.col("released")).cast("int")))
    return out, allocations.join(named, "resource_name", "left_anti")


def resize_pools(pools: DataFrame, changes: DataFrame, new_max: str = "new_max") -> DataFrame:
    """Apply new maxima, moving free capacity by the change.

    ``status`` is ``null_max`` when either maximum is null, ``negative`` when
    free would fall below zero, else ``resized``; rejected rows are unchanged.
    """
    j = pools.join(changes.select("pool_id", new_max), "pool_id", "left")
    moved = F.col("free") + (F.col(new_max) - F.col("max_capacity"))
    status = (F.when(F.col(new_max).isNull() | F.col("max_capacity").isNull(), F.lit("null_max"))
               .when(moved < 0, F.lit("negative")).otherwise(F.lit("resized")))
    ok = status == "resized"
    return j.select(
        *[c for c in pools.columns if c not in ("max_capacity", "free")],
        F.when(ok, F.col(new_max)).otherwise(F.col("max_capacity")).cast("int").alias("max_capacity"),
        F.when(ok, moved).otherwise(F.col("free")).cast("int").alias("free"),
        status.alias("status"))
