"""Health of replicated machines and of web sites, from the reports that monitors send."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyops.functions.time import bucket_start

REPLICATION_STATES = ("Replicating", "Resynchronizing", "Suspended", "Error")


def replication_health(reports: DataFrame, states: Sequence[str] = REPLICATION_STATES, broken_above: float = 100.0) -> DataFrame:
    """Per replication host, its machines in each state side by side, from the newest run of that host.

    ``reports`` has a row for each machine and collection run:
    ``primary_server``, ``run_number``, ``logged``, ``state`` and
    ``average_size``; exact repeats (all columns) count once. A host's newest run
    may be older than that of others. Machines in any other state, or none, are
    counted in ``other_state``, and those with a larger ``average_size`` than
    ``broken_above`` in ``broken``. Reports are counted per host and run before
    they are shuffled, so a busy host costs no more than others.
    """
    state = F.col("state")
    runs = reports.distinct().groupBy("primary_server", "run_number").agg(
        F.max("logged").alias("last_logged"), F.count("*").alias("machines"),
        *(F.count_if(state == s).alias(s.lower()) for s in states),
        F.count_if(state.isNull() | ~state.isin(*states)).alias("other_state"),
        F.count_if(F.col("average_size") > broken_above).alias("broken"), F.avg("average_size").alias("average_size"))
    newest = F.max(F.struct(*(c for c in runs.columns if c != "primary_server")))  # the run number comes first
    return runs.groupBy("primary_server").agg(newest.alias("_run")).select("primary_server", "_run.*")


def web_outages(results: DataFrame, period_seconds: int = 6 * 3600, least_locations: int = 2) -> DataFrame:
    """Outages of web tests: unbroken runs of periods in which enough locations failed.

    ``results`` has a row for each result: ``test_id``, ``location``, ``time``
    and ``failed``; exact repeats (all columns) count once. A period in which
    fewer than ``least_locations`` distinct locations failed, or without
    results, ends an outage. Columns: ``test_id``, ``outage_start``,
    ``outage_end``, ``failed_results`` and ``failed_locations``.
    """
    failures = (results.where("failed and time is not null").distinct()
                .groupBy("test_id", bucket_start("time", period_seconds).alias("period"), "location")
                .agg(F.count("*").alias("failures")))
    down = failures.groupBy("test_id", "period").agg(F.count("location").alias("places")).where(F.col("places") >= least_locations)
    # Within an unbroken run, a period's number and its place in the order of down periods rise together.
    place = F.row_number().over(Window.partitionBy("test_id").orderBy("period"))
    runs = down.select("test_id", "period", (F.unix_seconds("period") / period_seconds - place).cast("long").alias("run"))
    width = F.make_dt_interval(secs=F.lit(period_seconds))
    return failures.join(runs, ["test_id", "period"]).groupBy("test_id", "run").agg(
        F.min("period").alias("outage_start"), (F.max("period") + width).alias("outage_end"),
        F.sum("failures").alias("failed_results"), F.count_distinct("location").alias("failed_locations")).drop("run")


#: Severity of a cluster's fault -> its column in :func:`fault_table`.
FAULT_COLUMNS = {"Unknown": "unknown", "Information": "information", "Degraded/Warning": "degraded", "Minor": "minor",
                 "Major": "major", "Critical": "critical", "Fatal/NonRecoverable": "fatal"}


def fault_table(health: DataFrame) -> DataFrame:
    """Per cluster object, its faults of each severity side by side, with the latest one's time and reason.

    ``health`` is the clusters' health report, of which only faults count.
    Severities are compared ignoring case; any other, or none, is counted in
    ``other_severity``. Of faults reported at the same time the last record counts.
    """
    severity, known = F.lower("severity"), [s.lower() for s in FAULT_COLUMNS]
    latest = F.max(F.struct("reported", "record_id", "reason")).alias("_last")
    faults = health.where(F.col("record_type") == "fault").groupBy("cluster_name", "level", "object_name").agg(
        F.count("*").alias("faults"), *(F.count_if(severity == s.lower()).alias(name) for s, name in FAULT_COLUMNS.items()),
        F.count_if(severity.isNull() | ~severity.isin(*known)).alias("other_severity"), latest)
    return faults.select("*", F.col("_last.reported").alias("last_reported"), F.col("_last.reason").alias("last_reason")).drop("_last")
