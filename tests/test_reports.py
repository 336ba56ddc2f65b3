"""Reports on devices, hubs, replication and web tests, and what the catalogue knows. Hand-built rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyops.functions.time import ts_literal
from skyops.operators import health, registry
from skyops.plans import messages
from tests.compare import duck


def at(day: int, hour: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_active_devices_are_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = {r[0]: r[1:] for r in duck(folder).execute(messages.ACTIVE_DEVICES_SQL).fetchall()}
    got = {r.day: tuple(r)[1:] for r in messages.active_devices_report(spark, folder).collect()}
    assert got.keys() == exact.keys() and exact
    assert all(abs(a - b) <= max(1, b * 0.05) for day in exact for a, b in zip(got[day], exact[day]))


def test_units_are_billed_until_the_next_setting(spark):
    events = [(1, 1, at(1, 0), 2, "units", "4"), (1, 2, at(1, 12), 8, "units", "2"), (1, 3, at(1, 12), 8, "units", "6"),
              (1, 4, at(1, 13), 2, "name", "9"), (1, 5, at(2, 0), 2, "units", "1234567890"), (1, 6, at(3, 0), 16, None, None),
              (1, 7, at(1, 0, 3), 2, "units", "1"), (1, 8, at(1, 0, 5), 2, "units", "9"), (2, 9, at(31, 23), 2, "units", "3"),
              (2, 10, at(1, 1, 2), 16, None, None), (3, 11, at(1, 0), 16, None, None)]
    table = spark.createDataFrame(events, "hub_id long, event_id long, occurred timestamp, event_type int, detail1 string, detail2 string")
    got = registry.unit_hours(table.union(table), ts_literal("2025-04-11T00:00:00Z")).collect()
    assert sorted((r.hub_id, r.month.month, r.unit_hours, r.peak_units) for r in got) == [
        (1, 1, 4 * 12 + 6 * 36.0, 6), (1, 3, 31 * 24.0, 1), (1, 4, 240.0, 1), (2, 1, 3.0, 3), (2, 2, 3.0, 3)]


def test_each_host_is_reported_from_its_own_newest_run(spark):
    reports = [(1, 5, "a", "Error", 101.0), (1, 5, "b", "Replicating", None), (1, 5, "b", "Replicating", None), (1, 4, "c", "Error", 1.0),
               (2, 3, "d", None, 100.0), (2, 3, "e", "Paused", 300.0)]
    table = spark.createDataFrame(reports, "primary_server long, run_number long, machine string, state string, average_size double")
    rows = health.replication_health(table.withColumn("logged", F.timestamp_seconds("run_number"))).drop("last_logged").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 5, 2, 1, 0, 0, 1, 0, 1, 101.0), (2, 3, 2, 0, 0, 0, 0, 2, 1, 200.0)]


def test_an_outage_ends_with_a_period_that_is_not_down(spark):
    results = [(1, 1, at(1, 0), True), (1, 2, at(1, 5), True), (1, 2, at(1, 6), True), (1, 3, at(1, 7), True), (1, 3, at(1, 7), True),
               (1, 1, at(1, 12), True), (1, 2, at(1, 13), False), (1, 1, at(1, 18), True), (1, 2, at(1, 18), True), (2, 1, at(1, 0), True)]
    table = spark.createDataFrame(results, "test_id long, location long, time timestamp, failed boolean")
    rows = health.web_outages(table).selectExpr("test_id", "hour(outage_start)", "timestampdiff(HOUR, outage_start, outage_end)",
                                                "failed_results", "failed_locations").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 0, 12, 4, 3), (1, 18, 6, 2, 2)]
