"""Hand-worked cases of exact text files, maintenance, messages and decoded codes. All rows are made up for the tests."""

import datetime as dt
import json

from skyops.functions.time import ts_literal
from skyops.operators import inventory, logs, search, tables
from skyops.streaming import jobs


def test_late_and_repeated_messages_are_delivered_once_across_a_restart(spark, tmp_path):
    at = lambda hour: dt.datetime(2025, 10, 1, hour)
    arrivals = [[("a", at(12))], [("b", at(15)), ("b", at(15))], [("c", at(9)), ("a", at(12))], [("d", at(16)), ("c", at(9))]]
    source, out = str(tmp_path / "in"), str(tmp_path / "sink")
    schema = spark.createDataFrame([], "message_id string, enqueued timestamp").schema
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{i}")
        jobs.deliver_once(jobs.file_stream(spark, f"{source}/*/*.parquet", schema), out, lambda new: new)
    assert sorted(r.message_id for r in spark.read.parquet(f"{out}/out").collect()) == ["a", "b", "c", "d"]
    # A micro-batch that was written but not committed is tried again and replaces what it wrote before.
    for name in ("3", ".3.crc"):
        (tmp_path / "sink/checkpoint/commits" / name).unlink()
    jobs.deliver_once(jobs.file_stream(spark, f"{source}/*/*.parquet", schema), out, lambda new: new)
    assert sorted(r.message_id for r in spark.read.parquet(f"{out}/out").collect()) == ["a", "b", "c", "d"]


def test_equal_names_in_one_batch_are_inserted_once(spark):
    hubs = spark.createDataFrame([("Taken", "Active"), ("gone", "Deleted")], "name string, state string")
    owners = spark.createDataFrame([(1, "S1")], "id long, subscription_id string")
    rows = spark.createDataFrame([("new", "s1"), ("NEW", "s1"), ("taken", "s1"), ("gone", "s1"), ("new", "none")],
                                 "name string, subscription_id string")
    got = sorted((r.name, r.subscription_id, r.status) for r in tables.insert_checked(hubs, rows, owners).collect())
    assert got == [("NEW", "s1", "inserted"), ("gone", "s1", "inserted"), ("new", "none", "missing_owner"),
                   ("new", "s1", "duplicate_name"), ("taken", "s1", "duplicate_name")]


def test_capacity_runs_out(spark):
    pools = spark.createDataFrame([(1, 1), (2, 2)], "pool_id long, free int")
    requests = spark.createDataFrame([(i,) for i in range(5)], "hub_id long")
    now = ts_literal("2025-10-15T00:00:00Z")
    rows = sorted(tables.assign_capacity(requests, pools, 3, now).collect())
    assert [(r.hub_id, r.pool_id, r.status) for r in rows] == [
        (0, 2, "assigned"), (1, 1, "assigned"), (2, 2, "assigned"), (3, None, "rejected"), (4, None, "rejected")]
    none = tables.assign_capacity(requests, pools.where("free > 9"), 0, now).collect()
    assert {r.status for r in none} == {"rejected"} and len({r.expiry for r in [*rows, *none]}) == 1
    assert rows[0].expiry is not None


def test_time_bounds_reach_the_scan(spark, sf0001, capsys):
    machines = spark.read.parquet(f"{sf0001}/machines.parquet")
    samples = spark.read.parquet(f"{sf0001}/metric_samples.parquet")
    for df, column in ((inventory.newest_run(machines), "run_time"),
                       (search.last_closed_period(samples, "ts", "hourly", ts_literal("2025-10-15T00:30:00Z")), "ts")):
        df.explain("formatted")
        assert f"GreaterThanOrEqual({column}," in capsys.readouterr().out


def test_codes_of_each_source(spark):
    machines = spark.createDataFrame([("m1", ["x", "powerstate/RUNNING"]), ("m2", []), ("m3", ["0"])],
                                     "machine_id string, statuses array<string>")
    health = spark.createDataFrame([(1, "metric", 4, None), (2, "metric", 9, None), (3, "fault", None, "critical"),
                                    (4, "fault", 0, None), (5, "other", 1, "Minor")],
                                   "record_id long, record_type string, unit_code int, severity string")
    assert {(r.item, r.code, r.value) for r in inventory.decode_codes(machines, health).collect()} == {
        ("m1", "powerstate/RUNNING", "Running"), ("m2", None, None), ("m3", "0", None), ("1", "4", "Percentage"),
        ("2", "9", None), ("3", "critical", "6"), ("4", None, None)}


def test_rules_of_an_interface(spark):
    rule = "struct<name string, protocol string, source_ports string, destination_ports string, source_prefix string, " \
           "destination_prefix string, access string, priority int, direction string>"
    machines = spark.createDataFrame([(dt.datetime(2025, 1, 1), "m", "n", [("i1", "/S/1/G/rg/x"), ("i2", None), ("i3", "/none")])],
                                     "run_time timestamp, machine_id string, name string, nics array<struct<nic_id string, nsg_id string>>")
    one = ("r", "Tcp", "*", None, "*", "*", "Allow", 100, "Inbound")
    groups = spark.createDataFrame([("/s/1/g/rg/x", "west", [one, one])], f"nsg_id string, location string, rules array<{rule}>")
    rows = inventory.expand_security_rules(machines, groups).collect()
    assert [(r.nic_id, r.resource_group, r.rule_name, r.priority) for r in rows] == [("i1", "rg", "r", 100)] * 2


def test_transaction_metrics_are_typed(spark):
    names = [*logs.METRIC_TOTALS, "availability", *logs.METRIC_LATENCIES, *logs.METRIC_SHARES]
    schema = "account string, table_name string, partition_key string, row_key string, " + ", ".join(
        f"{n} {'string' if n in logs.METRIC_TOTALS else 'double'}" for n in names)
    table = logs.TRANSACTION_TABLES
    values = [" +7 ", "x", "99999999999999999999", None, 99.5, 2.5, 3.5, *[0.1] * 8]
    rows = [("a", table + "Blob", "20251001T0005", "user;All", *values), ("a", table + "Blob", "20251001Tx", "user;All", *values),
            ("a", table + "blob", "20251001T0005", "user;All", *values), ("a", table + "File", "20260101T0005", "user;All", *values)]
    got = logs.type_transaction_metrics(spark.createDataFrame(rows, schema), "20250901T0000", "20251031T2359").collect()
    assert [(r.service, r.total_requests, r.total_billable_requests, r.total_ingress, r.total_egress,
             r.average_e2e_latency, r.average_server_latency) for r in got] == [("Blob", 7, None, None, None, 2, 4)] * 2
    assert sorted(r.ts is None for r in got) == [False, True]
