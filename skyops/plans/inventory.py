"""Inventory reports and the snapshot job over ``machines``.

Most reports look at the newest collection run (the latest UTC day of
``run_time``); the flattening queries that say so read every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.operators import documents as D
from skyops.operators import inventory as I
from skyops.operators.health import FAULT_COLUMNS, fault_table
from skyops.session import read_table, run_dir


def _machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "machines")


def _newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.newest_run(_machines(spark, tables_dir))


NEWEST_RUN_CTE = """
WITH m AS (SELECT * FROM machines
           WHERE CAST(timezone('UTC', run_time) AS DATE) =
                 (SELECT max(CAST(timezone('UTC', run_time) AS DATE)) FROM machines))
"""

POWER_STATE_SQL = """CASE
  WHEN list_contains(statuses, 'PowerState/running') OR list_contains(statuses, 'ReadyRole') THEN 'Running'
  WHEN list_contains(statuses, 'PowerState/stopped') OR list_contains(statuses, 'StoppedVM') THEN 'Stopped'
  WHEN list_contains(statuses, 'PowerState/deallocated') OR list_contains(statuses, 'StoppedDeallocated')
    THEN 'Deallocated' END"""


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inventory row of the newest run, unchanged."""
    return _newest(spark, tables_dir).select("run_time", "machine_id", "name")


LATEST_RUN_SQL = NEWEST_RUN_CTE + "SELECT run_time, machine_id, name FROM m"


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines per location and power state in the newest run."""
    return I.status_counts(_newest(spark, tables_dir))


STATUS_COUNTS_SQL = NEWEST_RUN_CTE + f"""
SELECT location, {POWER_STATE_SQL} AS power_state, count(*) AS machine_count FROM m GROUP BY 1, 2
"""


def sequence_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop waves of the newest run by integer sequence tag."""
    return I.sequence_waves(_newest(spark, tables_dir), "stop")


SEQUENCE_WAVES_SQL = NEWEST_RUN_CTE + """
, s AS (SELECT machine_id, TRY_CAST(list_filter(map_entries(tags), lambda e: lower(e.key) = 'sequence')[1].value
                AS INTEGER) AS sequence FROM m)
SELECT machine_id, sequence, CAST(dense_rank() OVER (ORDER BY sequence) AS INTEGER) AS wave
FROM s WHERE sequence IS NOT NULL
"""


def inventory_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the newest run into machine, disk, extension, interface and tag tables.

    Each table is written below a fresh folder of the shared checkpoint folder;
    a table with no rows gets one hidden ``NO RESOURCE FOUND`` row. The machine
    table is read back from its files, which also cuts the lineage.
    """
    newest = _newest(spark, tables_dir)
    tables = {
        "machines": (I.machine_table(newest), "machine_id"),
        "disks": (I.flatten_disks(newest), "machine_id"),
        "extensions": (I.flatten_extensions(newest), "machine_id"),
        "interfaces": (I.machine_interfaces(newest), "machine_id"),
        "tags": (I.explode_tags(newest), "machine_id"),
    }
    out = run_dir(spark, "inventory_snapshot")
    for name, (df, key) in tables.items():
        I.fill_empty(df, key).write.parquet(f"{out}/{name}")
    machines = spark.read.parquet(f"{out}/machines")
    return machines.where(~F.col("hidden")).drop("hidden")


INVENTORY_SNAPSHOT_SQL = NEWEST_RUN_CTE + f"""
SELECT machine_id, name, resource_group, location, size, deployment, {POWER_STATE_SQL} AS power_state,
       CAST(len(disks) AS INTEGER) AS disk_count,
       CAST(coalesce((SELECT sum(d.size_gb) FROM (SELECT unnest(disks) AS d) WHERE d.kind = 'data'), 0) AS BIGINT)
         AS data_disk_gb,
       CAST(len(nics) AS INTEGER) AS nic_count, CAST(len(extensions) AS INTEGER) AS extension_count
FROM m
"""


def inventory_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines added, removed, resized or in another power state since the run before."""
    return I.run_changes(_machines(spark, tables_dir))


INVENTORY_CHANGES_SQL = f"""
WITH s AS (SELECT lower(machine_id) AS id, CAST(timezone('UTC', run_time) AS DATE) AS d, run_time, size,
                  {POWER_STATE_SQL} AS power FROM machines),
m AS (SELECT * FROM s QUALIFY row_number() OVER (
        PARTITION BY id, d ORDER BY run_time DESC, size DESC NULLS LAST, power DESC NULLS LAST) = 1),
r AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM (SELECT DISTINCT d FROM m)),
later AS (SELECT r.d AS run_day, m.* FROM r JOIN m ON m.d = r.d WHERE before IS NOT NULL),
earlier AS (SELECT r.d AS run_day, m.* FROM r JOIN m ON m.d = r.before),
p AS (SELECT coalesce(a.run_day, b.run_day) AS run_day, coalesce(a.id, b.id) AS id, a.id AS old_id, b.id AS new_id,
             a.size AS old_size, b.size AS new_size, a.power AS old_power, b.power AS new_power
      FROM earlier a FULL JOIN later b ON a.run_day = b.run_day AND a.id = b.id)
SELECT run_day, id AS machine_id, 'added' AS change, NULL AS old_value, NULL AS new_value FROM p WHERE old_id IS NULL
UNION ALL SELECT run_day, id, 'removed', NULL, NULL FROM p WHERE new_id IS NULL
UNION ALL SELECT run_day, id, 'size', old_size, new_size FROM p
          WHERE old_id = new_id AND old_size IS DISTINCT FROM new_size
UNION ALL SELECT run_day, id, 'power_state', old_power, new_power FROM p
          WHERE old_id = new_id AND old_power IS DISTINCT FROM new_power
"""


def flatten_disks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per disk of every inventory row."""
    return I.flatten_disks(_machines(spark, tables_dir)).select(
        "machine_id", "run_time", "disk_index", "name", "kind", "tier", "size_gb", "managed", "uri")


FLATTEN_DISKS_SQL = """
SELECT machine_id, run_time, CAST(i - 1 AS INTEGER) AS disk_index, disks[i].name, disks[i].kind,
       disks[i].tier, disks[i].size_gb, disks[i].managed, disks[i].uri
FROM (SELECT *, unnest(range(1, len(disks) + 1)) AS i FROM machines)
"""


def join_list_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inventory row's extension names joined in order, each followed by ';'."""
    m = _machines(spark, tables_dir).select("machine_id", "run_time", "extensions")
    return I.join_list_column(m, "extensions", ";", field="name", out="extension_list").drop("extensions")


EXTENSION_LIST_SQL = """
SELECT machine_id, run_time, array_to_string(list_transform(extensions, lambda e: e.name || ';'), '')
  AS extension_list FROM machines
"""


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine rows of the newest run, once per visible tag, labelled 'key : value'."""
    return I.explode_tags(_newest(spark, tables_dir))


EXPLODE_TAGS_SQL = NEWEST_RUN_CTE + """
SELECT machine_id, e.key || ' : ' || e.value AS tag
FROM (SELECT machine_id, unnest(map_entries(tags)) AS e FROM m) WHERE strpos(e.key, '-LabUId') = 0
"""


def convert_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total disk size of each machine of the newest run in GB, MB and TB."""
    return I.disk_totals(_newest(spark, tables_dir))


CONVERT_SIZES_SQL = NEWEST_RUN_CTE + """
, t AS (SELECT machine_id, CAST(coalesce(list_sum(list_transform(disks, lambda d: d.size_gb)), 0) AS BIGINT) AS g FROM m)
SELECT machine_id, g AS total_gb, g * 1024 AS total_mb, g / 1024.0 AS total_tb FROM t
"""


def classify_disk_iops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected IOPS of every disk of the newest run."""
    return I.classify_disk_iops(_newest(spark, tables_dir)).select(
        "machine_id", "disk_index", "tier", "size_gb", "iops")


DISK_IOPS_SQL = NEWEST_RUN_CTE + """
, d AS (SELECT machine_id, size, CAST(i - 1 AS INTEGER) AS disk_index, disks[i] AS x
        FROM (SELECT *, unnest(range(1, len(disks) + 1)) AS i FROM m))
SELECT machine_id, disk_index, x.tier, x.size_gb,
  CAST(CASE WHEN x.tier = 'Standard' THEN (CASE WHEN lower(size) LIKE 'basic%' THEN 300 ELSE 500 END)
       WHEN x.tier = 'Premium' THEN (CASE WHEN x.size_gb <= 128 THEN 500 WHEN x.size_gb <= 512 THEN 2300
                                           WHEN x.size_gb <= 1024 THEN 5000 END) END AS INTEGER) AS iops
FROM d
"""


def disk_storage_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage account of each disk with a URI in the newest run."""
    return I.disk_storage_accounts(_newest(spark, tables_dir))


DISK_ACCOUNTS_SQL = NEWEST_RUN_CTE + """
, d AS (SELECT machine_id, CAST(i - 1 AS INTEGER) AS disk_index, disks[i].uri AS uri
        FROM (SELECT *, unnest(range(1, len(disks) + 1)) AS i FROM m))
SELECT machine_id, disk_index, lower(split_part(split_part(split_part(uri, '://', 2), '/', 1), '.', 1)) AS account
FROM d WHERE uri IS NOT NULL
"""


def machine_network_interfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network interfaces of the newest run with their first IP configuration."""
    return I.machine_interfaces(_newest(spark, tables_dir))


INTERFACES_SQL = NEWEST_RUN_CTE + """
SELECT machine_id, n.nic_id, n.nsg_id, n.ip_configurations[1].private_ip AS private_ip,
       n.ip_configurations[1].subnet_id AS subnet_id
FROM (SELECT machine_id, unnest(nics) AS n FROM m)
"""


def unify_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inventory row labelled Classic or ARM with its decoded power state."""
    return I.label_deployment(_machines(spark, tables_dir))


UNIFY_INVENTORY_SQL = f"""
SELECT machine_id, run_time,
       CASE lower(deployment) WHEN 'classic' THEN 'Classic' WHEN 'arm' THEN 'ARM' END AS deployment_type,
       {POWER_STATE_SQL} AS power_state
FROM machines
"""


def split_resource_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subnet paths of all IP configurations, split into their parts."""
    m = _machines(spark, tables_dir)
    subnets = (m.select(F.explode("nics").alias("n"))
                .select(F.explode("n.ip_configurations").alias("c"))
                .select(F.col("c.subnet_id").alias("subnet_id")).distinct())
    return I.split_resource_ids(subnets, "subnet_id")


SPLIT_RESOURCE_IDS_SQL = """
WITH s AS (SELECT DISTINCT c.subnet_id FROM (
  SELECT unnest(n.ip_configurations) AS c FROM (SELECT unnest(nics) AS n FROM machines)))
SELECT subnet_id, string_split(subnet_id, '/')[5] AS resource_group,
       string_split(subnet_id, '/')[9] AS network, string_split(subnet_id, '/')[11] AS subnet,
       string_split(subnet_id, '/')[-1] AS resource_name
FROM s
"""


def reconcile_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag keys of each machine in the newest run reconciled with its resource group's tag keys.

    The group declares the tag keys its machines must carry; every declared
    key is required. A machine's own keys that its group does not declare are
    reported as undeclared, shared ones as matched; hidden lab keys are left
    out on both sides. The group table has a fixed size, so Catalyst
    broadcasts it under its size threshold and sort-merges otherwise.
    """
    machines = _newest(spark, tables_dir).select("machine_id", "resource_group", "tags")
    groups = read_table(spark, tables_dir, "resource_groups").select(
        F.lower("name").alias("_group"), F.col("tags").alias("_group_tags"))
    pair = ["machine_id", "resource_group"]
    declared = (machines.join(groups, F.lower(machines["resource_group"]) == groups["_group"])
                        .select(*pair, F.explode(F.map_keys("_group_tags")).alias("key"))
                        .where(~F.col("key").contains(I.HIDDEN_TAG)))
    supplied = (machines.select(*pair, F.explode(F.map_keys("tags")).alias("key"))
                        .where(~F.col("key").contains(I.HIDDEN_TAG)))
    return D.reconcile_keys(declared, supplied, pair, default=None)


RECONCILE_KEYS_SQL = NEWEST_RUN_CTE + """,
d AS (SELECT DISTINCT m.machine_id, m.resource_group, lower(t.k) AS key
      FROM m JOIN resource_groups g ON lower(m.resource_group) = lower(g.name),
           unnest(map_keys(g.tags)) AS t(k)
      WHERE NOT contains(t.k, '-LabUId')),
s AS (SELECT DISTINCT m.machine_id, m.resource_group, lower(t.k) AS key
      FROM m, unnest(map_keys(m.tags)) AS t(k)
      WHERE NOT contains(t.k, '-LabUId'))
SELECT coalesce(d.machine_id, s.machine_id) AS machine_id, coalesce(d.resource_group, s.resource_group) AS resource_group,
       coalesce(d.key, s.key) AS key,
       CASE WHEN d.key IS NULL THEN 'undeclared' WHEN s.key IS NULL THEN 'missing' ELSE 'matched' END AS status
FROM d FULL OUTER JOIN s ON d.machine_id = s.machine_id AND d.resource_group = s.resource_group AND d.key = s.key
"""


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power states, unit codes and severities of all records, as common values."""
    return I.decode_codes(read_table(spark, tables_dir, "machines"), read_table(spark, tables_dir, "cluster_health"))


def expand_security_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every security rule of every machine's interfaces, for all inventory runs."""
    return I.expand_security_rules(read_table(spark, tables_dir, "machines"), read_table(spark, tables_dir, "security_groups"))


def exposed_machines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machines of the newest run whose remote login ports can be reached from the internet."""
    return I.exposed_machines(_newest(spark, tables_dir), read_table(spark, tables_dir, "security_groups"))


EXPOSED_MACHINES_SQL = NEWEST_RUN_CTE + """,
i AS (SELECT machine_id, n.nic_id, lower(n.nsg_id) AS g, n.ip_configurations AS ips FROM (SELECT machine_id, unnest(nics) AS n FROM m)),
r AS (SELECT lower(nsg_id) AS g, r.*, unnest([22, 3389]) AS port FROM (SELECT nsg_id, unnest(rules) AS r FROM security_groups)),
o AS (SELECT g, port, priority, lower(access) = 'allow' AS allows, destination_prefix AS dest,
             string_split(split_part(destination_prefix, '/', 1), '.') AS net,
             CAST(pow(2, 32 - TRY_CAST(nullif(split_part(destination_prefix, '/', 2), '') AS INTEGER)) AS BIGINT) AS width
      FROM r WHERE lower(direction) = 'inbound' AND lower(protocol) IN ('tcp', '*') AND priority IS NOT NULL
        AND lower(source_prefix) IN ('internet', '0.0.0.0/0', '*') AND access IS NOT NULL
        AND (destination_ports IN ('*', CAST(port AS VARCHAR))
             OR (contains(destination_ports, '-') AND port BETWEEN CAST(split_part(destination_ports, '-', 1) AS INTEGER)
                                                              AND CAST(split_part(destination_ports, '-', 2) AS INTEGER)))),
a AS (SELECT machine_id, nic_id, g, ips, string_split(unnest(ips).private_ip, '.') AS ip FROM i),
hit AS (SELECT i.machine_id, i.nic_id, i.ips, o.g, port, priority, allows FROM i JOIN o USING (g) WHERE dest = '*'
        UNION SELECT a.machine_id, a.nic_id, a.ips, o.g, port, priority, allows FROM a JOIN o USING (g)
        WHERE width IS NOT NULL AND len(ip) = 4
          AND (CAST(ip[1] AS BIGINT) * 16777216 + CAST(ip[2] AS BIGINT) * 65536 + CAST(ip[3] AS BIGINT) * 256 + CAST(ip[4] AS BIGINT)) // width
            = (CAST(net[1] AS BIGINT) * 16777216 + CAST(net[2] AS BIGINT) * 65536 + CAST(net[3] AS BIGINT) * 256 + CAST(net[4] AS BIGINT)) // width),
first AS (SELECT * FROM hit QUALIFY priority = min(priority) OVER (PARTITION BY machine_id, nic_id, ips, g, port))
SELECT DISTINCT machine_id, nic_id, port, priority FROM first GROUP BY machine_id, nic_id, ips, g, port, priority HAVING bool_and(allows)
"""


def cluster_fault_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults of every cluster object by severity, with the latest reason."""
    return fault_table(read_table(spark, tables_dir, "cluster_health"))


CLUSTER_FAULTS_SQL = """
SELECT cluster_name, level, object_name, count(*) AS faults, """ + ", ".join(
    f"count(*) FILTER (WHERE lower(severity) = '{s.lower()}')" for s in FAULT_COLUMNS) + """,
       count(*) FILTER (WHERE severity IS NULL OR lower(severity) NOT IN (""" + ", ".join(f"'{s.lower()}'" for s in FAULT_COLUMNS) + """)),
       max(reported), last(reason ORDER BY reported, record_id)
FROM cluster_health WHERE record_type = 'fault' GROUP BY 1, 2, 3
"""
