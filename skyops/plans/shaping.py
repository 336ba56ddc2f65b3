"""Derived columns over the registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyops.functions.time import ts_literal
from skyops.operators import shaping as SH
from skyops.session import read_table


def add_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each allocation's step duration in seconds and its age in minutes at 2025-11-01T00:00Z."""
    allocs = read_table(spark, tables_dir, "allocations")
    out = SH.add_durations(allocs, "created", "updated", ts_literal("2025-11-01T00:00:00Z"))
    return out.select("resource_name", "duration_s", "age_min")


DURATIONS_SQL = """
SELECT resource_name, (epoch_us(updated) - epoch_us(created)) / 1e6 AS duration_s,
       CAST(round_even((epoch_us(TIMESTAMPTZ '2025-11-01 00:00:00+00') - epoch_us(created)) / 60e6, 0) AS BIGINT)
         AS age_min
FROM allocations
"""
