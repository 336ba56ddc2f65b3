import pytest

from skyops.operators import inventory as I
from skyops.plans import inventory as P
from tests.compare import assert_same, duck

CASES = [
    (P.latest_run, P.LATEST_RUN_SQL),
    (P.status_counts, P.STATUS_COUNTS_SQL),
    (P.sequence_waves, P.SEQUENCE_WAVES_SQL),
    (P.inventory_snapshot_job, P.INVENTORY_SNAPSHOT_SQL),
    (P.flatten_disks, P.FLATTEN_DISKS_SQL),
    (P.join_list_column, P.EXTENSION_LIST_SQL),
    (P.explode_tags, P.EXPLODE_TAGS_SQL),
    (P.convert_sizes, P.CONVERT_SIZES_SQL),
    (P.classify_disk_iops, P.DISK_IOPS_SQL),
    (P.disk_storage_accounts, P.DISK_ACCOUNTS_SQL),
    (P.machine_network_interfaces, P.INTERFACES_SQL),
    (P.unify_inventory, P.UNIFY_INVENTORY_SQL),
    (P.cluster_fault_report, P.CLUSTER_FAULTS_SQL),
    (P.exposed_machines_report, P.EXPOSED_MACHINES_SQL),
    (P.split_resource_ids, P.SPLIT_RESOURCE_IDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)


def test_fill_empty_adds_one_hidden_row_only_when_empty(spark):
    empty = spark.createDataFrame([], "machine_id string, n int")
    rows = I.fill_empty(empty, "machine_id").collect()
    assert [(r.machine_id, r.n, r.hidden) for r in rows] == [(I.NO_RESOURCE, None, True)]
    full = spark.createDataFrame([("a", 1)], "machine_id string, n int")
    assert [(r.machine_id, r.hidden) for r in I.fill_empty(full, "machine_id").collect()] == [("a", False)]


def test_iops_bounds_are_inclusive(spark):
    df = spark.createDataFrame(
        [("Basic_A1", "Standard", 10), ("standard_d2", "Standard", 10), ("x", "Premium", 128),
         ("x", "Premium", 129), ("x", "Premium", 512), ("x", "Premium", 1024), ("x", "Premium", 1025)],
        "size string, tier string, size_gb int")
    got = [r[0] for r in df.select(I.disk_iops(df["size"], df["tier"], df["size_gb"])).collect()]
    assert got == [300, 500, 500, 2300, 2300, 5000, None]


def test_waves_descend_for_start(spark):
    df = spark.createDataFrame([("a", {"Sequence": "2"}), ("b", {"sequence": "7"}), ("c", {"sequence": "x"}),
                                ("d", {"sequence": "2"}), ("e", {})], "machine_id string, tags map<string,string>")
    got = {r.machine_id: r.wave for r in I.sequence_waves(df, "start").collect()}
    assert got == {"b": 1, "a": 2, "d": 2}


def test_unknown_names_ignore_case_and_spaces(spark):
    req = spark.createDataFrame([(" VM1 ",), ("vm2",), ("vm2",), (None,)], "requested string")
    known = spark.createDataFrame([("vm1",)], "name string")
    assert sorted(r.requested for r in I.unknown_names(req, known).collect() if r.requested) == ["vm2"]


def test_the_first_rules_that_cover_a_port_decide(spark):
    rule = "name string, protocol string, source_ports string, destination_ports string, source_prefix string, destination_prefix string, access string, priority int, direction string"
    anywhere = lambda ports, to, access, priority, protocol="TCP": ("r", protocol, "*", ports, "Internet", to, access, priority, "Inbound")
    # Made-up groups: one opens port 22 for a range, one denies what a later rule allows, one ties.
    groups = [("/g/A", [anywhere("20-30", "10.0.0.7/24", "Allow", 100), anywhere("*", "*", "Deny", 200), anywhere("22", "10.0.0.5", "Deny", 1)]),
              ("/g/b", [anywhere("3389", "*", "Deny", 5), anywhere("3389", "*", "Allow", 6), anywhere("22", "*", "Allow", 9, "Udp")]),
              ("/g/c", [anywhere("22", "*", "Allow", 5), anywhere("22", "*", "Deny", 5), anywhere("3389", "*", "allow", None), anywhere("3389", "*", "allow", 7)])]
    nic = "array<struct<nic_id string, nsg_id string, ip_configurations array<struct<private_ip string, subnet_id string>>>>"
    machines = [("m1", [("n1", "/G/a", [("10.0.0.200", None)]), ("n2", "/g/a", [("10.0.1.200", None), (None, None)])]),
                ("m2", [("n3", "/g/B", []), ("n4", "/g/c", None), ("n5", None, [])])]
    got = I.exposed_machines(spark.createDataFrame(machines, f"machine_id string, nics {nic}"),
                             spark.createDataFrame(groups, f"nsg_id string, rules array<struct<{rule}>>"))
    assert sorted(tuple(r) for r in got.collect()) == [("m1", "n1", 22, 100), ("m2", "n4", 3389, 7)]
