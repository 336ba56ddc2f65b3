"""Maintenance of the allocation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.operators import tables as T
from skyops.session import read_table

EXPIRY_BACKFILL_MINUTES = 60


def evolve_and_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a ``priority`` column (default 0), backfill missing expiries and raise deleting allocations' priority."""
    allocs = read_table(spark, tables_dir, "allocations")
    backfilled = F.timestamp_micros(F.unix_micros("created") + F.lit(EXPIRY_BACKFILL_MINUTES * 60_000_000))
    out = T.evolve_and_backfill(allocs, {"priority": ("int", 0)}, [
        (F.col("expiry").isNull() & (F.col("state") != "Committed"), "expiry", backfilled),
        (F.col("state") == "Deleting", "priority", F.lit(1)),
    ])
    return out.select("resource_name", "expiry", "priority")


EVOLVE_AND_BACKFILL_SQL = """
SELECT resource_name,
       CASE WHEN expiry IS NULL AND state <> 'Committed' THEN created + INTERVAL 60 MINUTE ELSE expiry END AS expiry,
       CAST(CASE WHEN state = 'Deleting' THEN 1 ELSE 0 END AS INTEGER) AS priority
FROM allocations
"""
