"""Machine inventory: nested machine documents to flat tables and reports.

A machine row carries arrays of disks, network interfaces and extensions and
a map of tags. Flattening uses generators (``posexplode``, ``inline``) and
higher-order functions, which run inside the JVM per row without a shuffle;
only the reports that compare across machines (waves, exclusions, unknown
names, quota totals) shuffle, and then on small derived keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyops.functions.time import bucket_start, utc_date

# Status codes of both deployment models and the power state each one means.
POWER_STATES = {
    "PowerState/running": "Running",
    "ReadyRole": "Running",
    "PowerState/stopped": "Stopped",
    "StoppedVM": "Stopped",
    "PowerState/deallocated": "Deallocated",
    "StoppedDeallocated": "Deallocated",
}

NO_RESOURCE = "NO RESOURCE FOUND"
HIDDEN_TAG = "-LabUId"


def newest_run(machines: DataFrame, ts: str = "run_time") -> DataFrame:
    """Rows of the newest collection run: the latest UTC calendar day of ``ts``.

    The newest time is a scalar subquery (one partial max per task, then one
    row), evaluated first, so the start of its day is compared in the scan.
    """
    newest = machines.select(bucket_start(F.max(ts), 86400)).scalar()
    return machines.where(F.col(ts) >= newest)


def power_state(statuses: str = "statuses") -> Column:
    """The power state named by the first decodable status code; null when none is known."""
    codes = F.create_map(*[F.lit(x) for kv in POWER_STATES.items() for x in kv])
    decoded = F.filter(F.transform(F.col(statuses), lambda s: F.try_element_at(codes, s)),
                       lambda x: x.isNotNull())
    return F.get(decoded, 0)


def run_changes(machines: DataFrame, ts: str = "run_time") -> DataFrame:
    """What changed from each collection run (a UTC day) to the next.

    One row per later run, machine and change: ``added``, ``removed``, ``size`` or
    ``power_state``, the last two with the old and new value. Machines are the
    same whatever the case of their ids; of several rows in a run the latest
    counts, then the greatest size and power state. One shuffle by machine puts
    its runs in order, and the list of all runs tells which neighbours are missing.
    """
    day = utc_date(ts)
    runs = machines.select(F.sort_array(F.collect_set(day))).scalar()
    seen = (machines.where(F.col(ts).isNotNull())
            .groupBy(F.lower("machine_id").alias("machine_id"), day.alias("day"))
            .agg(F.max(F.struct(F.col(ts), F.col("size"), power_state().alias("power_state"))).alias("now"))
            .withColumn("_at", F.array_position(runs, F.col("day")).cast("int")))
    by_run = Window.partitionBy("machine_id").orderBy("day")
    steps = seen.withColumns({"_before": F.lag("_at").over(by_run), "_after": F.lead("_at").over(by_run),
                              "old": F.lag("now").over(by_run), "next_run": F.get(runs, F.col("_at"))})
    went_on = F.coalesce(F.col("_before") == F.col("_at") - 1, F.lit(False))
    came_back = F.coalesce(F.col("_after") == F.col("_at") + 1, F.lit(False))

    def change(when: Column, run_day: str, name: str, field: str | None = None) -> Column:
        old, new = (F.col(f"{side}.{field}") if field else F.lit(None).cast("string") for side in ("old", "now"))
        return F.when(when, F.struct(F.col(run_day).alias("run_day"), F.lit(name).alias("change"),
                                     old.alias("old_value"), new.alias("new_value")))

    changes = F.array_compact(F.array(
        change(~went_on & (F.col("_at") > 1), "day", "added"),
        change(~came_back & F.col("next_run").isNotNull(), "next_run", "removed"),
        *(change(went_on & ~F.col(f"old.{f}").eqNullSafe(F.col(f"now.{f}")), "day", f, f) for f in ("size", "power_state"))))
    return (steps.select("machine_id", F.explode(changes).alias("_c"))
            .select("_c.run_day", "machine_id", "_c.change", "_c.old_value", "_c.new_value"))


def machine_table(machines: DataFrame) -> DataFrame:
    """One row per machine with its decoded power state and counts over its arrays."""
    data_gb = F.aggregate(F.filter("disks", lambda d: d["kind"] == "data"), F.lit(0).cast("bigint"),
                          lambda acc, d: acc + F.coalesce(d["size_gb"], F.lit(0)).cast("bigint"))
    return machines.select(
        "machine_id", "name", "resource_group", "location", "size", "deployment",
        power_state().alias("power_state"),
        F.size("disks").alias("disk_count"),
        data_gb.alias("data_disk_gb"),
        F.size("nics").alias("nic_count"),
        F.size("extensions").alias("extension_count"),
    )


def flatten_disks(machines: DataFrame, keep: Sequence[str] = ("machine_id", "run_time")) -> DataFrame:
    """One row per disk with the machine's ``keep`` columns; ``disk_index`` is 0-based."""
    return (machines.select(*keep, F.posexplode("disks").alias("disk_index", "_d"))
                    .select(*keep, F.col("disk_index").cast("int"), "_d.*"))


def flatten_extensions(machines: DataFrame, keep: Sequence[str] = ("machine_id",)) -> DataFrame:
    """One row per extension with its position."""
    return (machines.select(*keep, F.posexplode("extensions").alias("extension_index", "_e"))
                    .select(*keep, F.col("extension_index").cast("int"), "_e.*"))


_OCTET = r"(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4 = rf"({_OCTET}\.){{3}}{_OCTET}"


def _ipv4(text: Column) -> Column:
    """An IPv4 address as a number; null for any other text."""
    parts = F.transform(F.split(text, r"\."), lambda part: part.try_cast("long"))
    return F.when(text.rlike(f"^{_IPV4}$"), F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part))


def _in_range(address: Column, prefix: Column) -> Column:
    """Whether a range ``a.b.c.d/n`` holds an address."""
    free_bits = F.lit(32) - F.substring_index(prefix, "/", -1).try_cast("int")
    network = _ipv4(F.substring_index(prefix, "/", 1))
    return prefix.rlike(rf"^{_IPV4}/(3[0-2]|[12]?[0-9])$") & (
        F.call_function("shiftright", _ipv4(address), free_bits) == F.call_function("shiftright", network, free_bits))


def exposed_machines(machines: DataFrame, groups: DataFrame, ports: Sequence[int] = (22, 3389)) -> DataFrame:
    """Ports of each machine's interfaces that the internet can reach, with the priority of the rule that opens them.

    Inbound TCP rules for traffic from anywhere are weighed as the network does:
    of those that cover a port and one of the interface's addresses, the ones
    with the lowest priority number decide, and all of them must allow. A port
    without such a rule is closed. Rules with a missing field, or an address in
    another form than a range, don't count. Names and kinds are compared ignoring case.
    """
    rule = lambda field: F.col(f"rule.{field}")
    named = groups.select(F.lower("nsg_id").alias("_group"), F.explode("rules").alias("rule")).where(
        (F.lower(rule("direction")) == "inbound") & F.lower(rule("protocol")).isin("tcp", "*")
        & F.lower(rule("source_prefix")).isin("internet", "0.0.0.0/0", "*")).withColumn("port", F.explode(F.array(*map(F.lit, ports))))
    low, high = (F.regexp_extract(rule("destination_ports"), "^([0-9]+)-([0-9]+)$", k).try_cast("int") for k in (1, 2))
    covers = rule("destination_ports").isin("*") | (rule("destination_ports") == F.col("port").cast("string")) | F.col("port").between(low, high)
    opened = named.where(covers & rule("priority").isNotNull() & rule("access").isNotNull()).select(
        "_group", "port", rule("priority").alias("priority"), rule("destination_prefix").alias("_to"),
        (F.lower(rule("access")) == "allow").alias("_allows"))
    interfaces = machines.select("machine_id", F.explode("nics").alias("nic")).select(
        "machine_id", F.col("nic.nic_id").alias("nic_id"), F.lower("nic.nsg_id").alias("_group"),
        F.col("nic.ip_configurations.private_ip").alias("_addresses")).distinct()
    reached = interfaces.join(opened, "_group").where(
        (F.col("_to") == "*") | F.exists("_addresses", lambda a: F.coalesce(_in_range(a, F.col("_to")), F.lit(False))))
    interface = ["machine_id", "nic_id", "_group", "_addresses", "port"]
    deciding = reached.groupBy(*interface, "priority").agg(F.every("_allows").alias("open")).groupBy(*interface).agg(
        F.min(F.struct("priority", "open")).alias("first"))
    return deciding.where("first.open").select("machine_id", "nic_id", "port", "first.priority").distinct()


def machine_interfaces(machines: DataFrame, keep: Sequence[str] = ("machine_id",)) -> DataFrame:
    """One row per network interface with its first IP configuration lifted to columns."""
    nics = machines.select(*keep, F.explode("nics").alias("_n"))
    first = F.get(F.col("_n.ip_configurations"), 0)
    return nics.select(*keep, F.col("_n.nic_id").alias("nic_id"), F.col("_n.nsg_id").alias("nsg_id"),
                       first["private_ip"].alias("private_ip"), first["subnet_id"].alias("subnet_id"))


def join_list_column(df: DataFrame, col: str, sep: str = ";", field: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Join the array items in order, each followed by ``sep`` (the last included)."""
    items = F.transform(F.col(col), lambda x: x[field]) if field else F.col(col)
    joined = F.array_join(F.transform(items, lambda x: F.concat(x, F.lit(sep))), "")
    return df.withColumn(out or col, joined)


def explode_tags(df: DataFrame, tags: str = "tags", exclude: str = HIDDEN_TAG,
                 keep: Sequence[str] = ("machine_id",)) -> DataFrame:
    """One row per tag labelled ``key : value``, leaving out keys containing ``exclude``."""
    shown = F.map_filter(F.col(tags), lambda k, v: ~k.contains(exclude))
    return (df.select(*keep, F.explode(shown).alias("_k", "_v"))
              .select(*keep, F.concat("_k", F.lit(" : "), "_v").alias("tag")))


def convert_sizes(df: DataFrame, gb: Column) -> list[Column]:
    """A size in GB as whole GB, whole MB (x 1,024) and fractional TB (/ 1,024)."""
    return [gb.alias("total_gb"), (gb * F.lit(1024)).alias("total_mb"),
            (gb / F.lit(1024.0)).alias("total_tb")]


def disk_totals(machines: DataFrame) -> DataFrame:
    """Per machine row: total disk size in GB, MB and TB."""
    total = F.aggregate("disks", F.lit(0).cast("bigint"),
                        lambda acc, d: acc + F.coalesce(d["size_gb"], F.lit(0)).cast("bigint"))
    return machines.select("machine_id", *convert_sizes(machines, total))


def disk_iops(size: Column, tier: Column, size_gb: Column) -> Column:
    """Expected IOPS of a disk: Standard 300 on ``basic*`` machines, else 500;
    Premium 500 to 128 GB, 2,300 to 512, 5,000 to 1,024, else null (bounds inclusive)."""
    basic = F.lower(size).startswith("basic")
    return (F.when(tier == "Standard", F.when(basic, F.lit(300)).otherwise(F.lit(500)))
             .when(tier == "Premium",
                   F.when(size_gb <= 128, F.lit(500)).when(size_gb <= 512, F.lit(2300))
                    .when(size_gb <= 1024, F.lit(5000)))
             .cast("int"))


def classify_disk_iops(machines: DataFrame, size_limits: DataFrame | None = None) -> DataFrame:
    """One row per disk with its expected IOPS; with ``size_limits`` (size, max_iops) also the machine's limit."""
    disks = flatten_disks(machines, keep=("machine_id", "size"))
    out = disks.select("machine_id", "size", "disk_index", "tier", "size_gb",
                       disk_iops(F.col("size"), F.col("tier"), F.col("size_gb")).alias("iops"))
    if size_limits is not None:
        out = out.join(size_limits, "size", "left")
    return out


def storage_account(uri: Column) -> Column:
    """The first label of a URI's host, lower-cased."""
    host = F.try_parse_url(uri, F.lit("HOST"))
    return F.lower(F.substring_index(host, ".", 1))


def disk_storage_accounts(machines: DataFrame) -> DataFrame:
    """Storage account of each disk that has a URI."""
    disks = flatten_disks(machines, keep=("machine_id",)).where(F.col("uri").isNotNull())
    return disks.select("machine_id", "disk_index", storage_account(F.col("uri")).alias("account"))


def split_resource_ids(df: DataFrame, col: str) -> DataFrame:
    """Split a resource path on ``/``: segment 4 is the group, 8 the network or account,
    10 the subnet and the last the resource name (zero-based; missing segments are null)."""
    parts = F.split(F.col(col), "/")
    return df.select(col, F.get(parts, 4).alias("resource_group"), F.get(parts, 8).alias("network"),
                     F.get(parts, 10).alias("subnet"), F.try_element_at(parts, F.lit(-1)).alias("resource_name"))


def label_deployment(machines: DataFrame) -> DataFrame:
    """Classic and resource-managed documents as one table labelled by deployment type."""
    d = F.lower(F.col("deployment"))
    kind = F.when(d == "classic", F.lit("Classic")).when(d == "arm", F.lit("ARM"))
    return machines.select("machine_id", "run_time", kind.alias("deployment_type"),
                           power_state().alias("power_state"))


def tag_value(tags: str, key: str) -> Column:
    """Value of the first tag whose key equals ``key`` ignoring case."""
    vals = F.map_values(F.map_filter(F.col(tags), lambda k, v: F.lower(k) == key.lower()))
    return F.get(vals, 0)


def sequence_waves(machines: DataFrame, action: str = "stop", tag: str = "sequence") -> DataFrame:
    """Machines with an integer ``sequence`` tag, grouped into dense-ranked waves.

    Ascending for ``stop``, descending for ``start``. The ranking window runs
    over the distinct sequence values only -- a handful of small integers -- and
    is joined back to the machines.
    """
    seq = (machines.select("machine_id", tag_value("tags", tag).alias("_v"))
                   .select("machine_id", F.col("_v").try_cast("int").alias("sequence"))
                   .where(F.col("sequence").isNotNull()))
    order = F.col("sequence").asc() if action == "stop" else F.col("sequence").desc()
    waves = (seq.select("sequence").distinct()
                .withColumn("wave", F.dense_rank().over(Window.orderBy(order)).cast("int")))
    return seq.join(waves, "sequence").select("machine_id", "sequence", "wave")


def exclude_listed(machines: DataFrame, groups: Sequence[str], excluded: Sequence[str] | DataFrame,
                   name: str = "name", group: str = "resource_group") -> DataFrame:
    """Machines in ``groups`` (all when empty) whose name is not excluded, ignoring case.

    A list of names is applied as an ``IN`` test; a DataFrame of names (column
    ``name``) as an anti join, for lists too long to ship with the plan.
    """
    out = machines
    if groups:
        out = out.where(F.lower(F.col(group)).isin([g.lower() for g in groups]))
    if isinstance(excluded, DataFrame):
        names = excluded.select(F.lower(F.col(name)).alias("_x")).distinct()
        return out.join(names, F.lower(F.col(name)) == F.col("_x"), "left_anti")
    if excluded:
        out = out.where(~F.coalesce(F.lower(F.col(name)).isin([x.lower() for x in excluded]), F.lit(False)))
    return out


def normalised(c: Column) -> Column:
    return F.lower(F.trim(c))


def unknown_names(requested: DataFrame, known: DataFrame, col: str = "requested",
                  known_col: str = "name") -> DataFrame:
    """Distinct requested values whose trimmed, lower-cased form matches no known name."""
    keys = known.select(normalised(F.col(known_col)).alias("_k")).distinct()
    req = requested.select(col).distinct()
    return req.join(keys, normalised(F.col(col)) == F.col("_k"), "left_anti")


def quota_usage(machines: DataFrame, cores: DataFrame, limit: int, alert_pct: float = 90.0,
                by: str = "location") -> DataFrame:
    """Cores of running machines per ``by`` against ``limit``; alert at ``alert_pct`` percent.

    ``cores`` maps ``size`` to ``cores``; it is tiny and joins by broadcast
    when under the threshold. Every location of the input gets a row.
    """
    running = F.when(power_state() == "Running", F.col("cores"))
    used = (machines.join(cores.select("size", "cores"), "size", "left")
                    .groupBy(by).agg(F.coalesce(F.sum(running), F.lit(0)).cast("bigint").alias("current_value")))
    pct = F.col("current_value") / F.lit(float(limit)) * F.lit(100.0)
    return used.select(by, "current_value", F.lit(int(limit)).cast("bigint").alias("quota_limit"),
                       pct.alias("usage_pct"), (pct >= F.lit(alert_pct)).alias("alert"))


def status_counts(machines: DataFrame, by: Sequence[str] = ("location",)) -> DataFrame:
    """Machines per ``by`` and decoded power state (null when unknown)."""
    return (machines.select(*by, power_state().alias("power_state"))
                    .groupBy(*by, "power_state").agg(F.count(F.lit(1)).alias("machine_count")))


def fill_empty(df: DataFrame, key: str, hidden: str = "hidden") -> DataFrame:
    """``df`` plus one hidden ``NO RESOURCE FOUND`` row when it has no rows.

    Emptiness is tested with a one-row probe (``limit(1)``) in an anti join,
    so nothing is counted and nothing reaches the driver.
    """
    spark = df.sparkSession
    probe = df.select(F.lit(1).alias("_one")).limit(1)
    filler = spark.range(1).select(F.lit(1).alias("_one")).join(probe, "_one", "left_anti")
    filler_row = filler.select(*[
        (F.lit(NO_RESOURCE) if f.name == key else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in df.schema.fields])
    return (df.withColumn(hidden, F.lit(False))
              .unionByName(filler_row.withColumn(hidden, F.lit(True))))


UNIT_CODES = {"0": "Bytes", "1": "BytesPerSecond", "2": "CountPerSecond", "3": "Seconds", "4": "Percentage"}
SEVERITIES = {"Unknown": "0", "Information": "2", "Degraded/Warning": "3", "Minor": "4", "Major": "5",
              "Critical": "6", "Fatal/NonRecoverable": "7"}


def _meaning(code: Column, values: dict[str, str]) -> Column:
    """What ``code`` stands for, whatever its letter case; null if it is not listed."""
    known = F.create_map(*[F.lit(x) for k, v in values.items() for x in (k.lower(), v)])
    return F.try_element_at(known, F.lower(code))


def decode_codes(machines: DataFrame, health: DataFrame) -> DataFrame:
    """Power states of machines, and unit codes and severities of cluster records, as common values.

    One row per machine row and per ``metric`` or ``fault`` record: ``source``,
    ``item``, ``code`` as stored and ``value``, null for a missing or unlisted code.
    """
    state = F.get("statuses", F.size("statuses") - 1)
    of_machines = machines.select(F.lit("machine").alias("source"), F.col("machine_id").alias("item"),
                                  state.alias("code"), _meaning(state, POWER_STATES).alias("value"))
    metric = F.col("record_type") == "metric"
    unit = F.col("unit_code").cast("string")
    of_records = health.where(F.col("record_type").isin("metric", "fault")).select(
        F.col("record_type").alias("source"), F.col("record_id").cast("string").alias("item"),
        F.when(metric, unit).otherwise(F.col("severity")).alias("code"),
        F.when(metric, _meaning(unit, UNIT_CODES)).otherwise(_meaning(F.col("severity"), SEVERITIES)).alias("value"))
    return of_machines.unionByName(of_records)


def expand_security_rules(machines: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per security rule that applies to a machine through one of its network interfaces.

    An interface's ``nsg_id`` names a group whatever its letter case. Rules are
    listed as they are; none overrides another. Interfaces without a known
    group, and groups without rules, give no row.
    """
    interfaces = machines.select("run_time", "machine_id", F.col("name").alias("machine_name"), F.explode("nics").alias("nic"))
    interfaces = interfaces.select("run_time", "machine_id", "machine_name", F.col("nic.nic_id").alias("nic_id"),
                                   F.lower("nic.nsg_id").alias("_group"))
    named = groups.select(F.lower("nsg_id").alias("_group"), "nsg_id", F.get(F.split("nsg_id", "/"), 4).alias("resource_group"),
                          "location", "rules")
    rules = interfaces.join(named, "_group").drop("_group").withColumn("rule", F.explode("rules"))
    return rules.select("run_time", "machine_id", "machine_name", "nic_id", "nsg_id", "resource_group", "location",
                        F.col("rule.name").alias("rule_name"),
                        *(F.col(f"rule.{c}").alias(c) for c in (
                            "protocol", "source_ports", "destination_ports", "source_prefix", "destination_prefix",
                            "access", "priority", "direction")))
