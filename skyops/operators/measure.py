"""Dashboard measures: counts, peaks, distinct counts and time-bucketed series.

Every measure groups with a partial (map-side) aggregate before the shuffle,
so a hot key -- one database can hold a large share of all samples -- arrives
at its reducer as one partial row per map task rather than as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyops.functions.time import bucket_start

VALUE = "aggregated_value"


def distinct_rows(df: DataFrame, spread_by: Sequence[str] | None = None) -> DataFrame:
    """Collapse exact repeat rows.

    With ``spread_by`` the rows are first hash-partitioned on those columns --
    the grouping keys of the aggregate that follows -- so the de-duplication and
    that aggregate share one shuffle. The keys must spread a hot entity over many
    groups (for example a resource *and* a time bucket).
    """
    if spread_by:
        df = df.repartition(*spread_by)
    return df.dropDuplicates()


_AGGS = {
    "avg": F.avg,
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
    "count": F.count,
}


def measure(df: DataFrame, agg: str, value: str | None, by: Sequence[str],
            interval_seconds: int | None = None, ts: str = "ts",
            having: Column | None = None) -> DataFrame:
    """``measure agg(value) by keys [, interval]`` as one grouped aggregate.

    The result column is ``aggregated_value``; with an interval the bucket start
    is ``bucket_start``. ``having`` filters on the aggregate.
    """
    keys = [F.col(k) for k in by]
    if interval_seconds:
        keys.append(bucket_start(ts, interval_seconds).alias("bucket_start"))
    if agg == "count" and value is None:
        aggregate = F.count(F.lit(1))
    elif agg == "count_distinct":
        aggregate = F.count_distinct(F.col(value))
    elif agg == "approx_count_distinct":
        aggregate = F.approx_count_distinct(F.col(value))
    else:
        aggregate = _AGGS[agg](F.col(value))
    out = df.groupBy(*keys).agg(aggregate.alias(VALUE))
    return out.where(having) if having is not None else out


def measure_count(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row count per key."""
    return measure(df, "count", None, by)


def measure_distinct(df: DataFrame, col: str, by: Sequence[str], exact: bool = True) -> DataFrame:
    """Distinct non-null values of ``col`` per key; exact unless asked otherwise."""
    return measure(df, "count_distinct" if exact else "approx_count_distinct", col, by)


def measure_max(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Peak value per key."""
    return measure(df, "max", value, by)


def measure_having(df: DataFrame, value: str, by: Sequence[str], above: float) -> DataFrame:
    """Keys whose peak ``value`` is strictly above ``above``."""
    return measure(df, "max", value, by, having=F.col(VALUE) > F.lit(above))


def measure_interval(df: DataFrame, agg: str, value: str, by: Sequence[str],
                     interval_seconds: int, ts: str = "ts") -> DataFrame:
    """Aggregate per key and epoch-aligned bucket; empty buckets give no row."""
    return measure(df, agg, value, by, interval_seconds, ts)


def hot_intervals(samples: DataFrame, metric: str, by: Sequence[str], interval_seconds: int,
                  above: float, ts: str = "ts", value: str = "average",
                  metric_col: str = "metric_name") -> DataFrame:
    """Buckets in which one metric's mean over distinct samples is above ``above``.

    Exact repeat rows count once and null values are ignored. The repeats are
    removed inside the partitioning of the final aggregate (keys plus bucket),
    so the plan has a single shuffle and a hot resource is spread over its
    buckets.
    """
    picked = samples.where((F.col(metric_col) == F.lit(metric)) & F.col(value).isNotNull())
    picked = picked.withColumn("bucket_start", bucket_start(ts, interval_seconds))
    unique = distinct_rows(picked, [*by, "bucket_start"])
    out = unique.groupBy(*by, "bucket_start").agg(F.avg(value).alias(VALUE))
    return out.where(F.col(VALUE) > F.lit(above))


def band_thresholds(df: DataFrame, value: str, bands: Sequence[tuple[float, str]],
                    default: str, out: str = "band") -> DataFrame:
    """Label ``value`` by the highest bound it strictly exceeds, else ``default``.

    ``bands`` is a list of ``(bound, label)``, e.g. ``[(85, "Warning"), (90, "Error")]``.
    """
    expr = None
    for bound, label in sorted(bands, key=lambda b: b[0], reverse=True):
        cond = F.col(value) > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def drill_down(df: DataFrame, parent_col: str, selected: str, child_col: str) -> DataFrame:
    """Distinct non-null child keys under the selected parent value."""
    return (df.where((F.col(parent_col) == F.lit(selected)) & F.col(child_col).isNotNull())
              .select(child_col).distinct())


def count_with_total(df: DataFrame, by: str, total_label: str = "Total",
                     out: str = "count") -> DataFrame:
    """Row count per value of ``by`` plus one grand-total row labelled ``total_label``.

    One ``ROLLUP`` computes both; ``grouping()`` tells the total row from a
    group whose key is null.
    """
    rolled = df.rollup(by).agg(F.count(F.lit(1)).alias(out), F.grouping(by).alias("_total"))
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col(by)).alias(by),
        F.col(out),
    )


def summary_with_series(df: DataFrame, value: str, by: Sequence[str], interval_seconds: int,
                        ts: str = "ts", once: bool = False) -> DataFrame:
    """Per key, the total of ``value`` and its ordered per-bucket series.

    Two aggregates: per key and bucket, then per key. The series holds one
    element per non-empty bucket, so its length is bounded by the time span,
    not by the number of rows. With ``once``, exact repeats of a row count once;
    they are removed in the shuffle that the first aggregate needs anyway.
    """
    placed = df.withColumn("bucket_start", bucket_start(ts, interval_seconds))
    if once:
        placed = distinct_rows(placed, [*by, "bucket_start"])
    per_bucket = placed.groupBy(*by, "bucket_start").agg(F.sum(value).alias("value"))
    return per_bucket.groupBy(*by).agg(
        F.sum("value").alias("total"),
        F.sort_array(F.collect_list(F.struct("bucket_start", "value"))).alias("series"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "occurrences") -> DataFrame:
    """Keys that occur in more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def status_counts(df: DataFrame, by: Sequence[str], out: str = "count") -> DataFrame:
    """Items per status (and any other keys); null statuses form their own group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out))


def availability_failures(probes: DataFrame, tests: DataFrame, test: str = "test", location: str = "location",
                          ts: str = "ts", status: str = "status", duration_ms: str = "duration_ms") -> DataFrame:
    """Periods in which enough locations failed a web availability test.

    ``probes`` holds one result per probe: ``test``, ``location``, ``ts``,
    ``status`` and ``duration_ms``. ``tests`` describes each test:
    ``test``, ``expected`` (status), ``timeout_secs``, ``frequency_secs`` and
    ``failed_location_count``. A probe fails when its status is not the
    expected one (or is missing) or it ran longer than the timeout (or has no
    duration). A period is an epoch-aligned bucket of the test's frequency;
    it is reported when at least ``failed_location_count`` distinct locations
    failed in it, with its probe, failure and location counts.

    The test table holds one row per configured test, so Catalyst broadcasts
    it under its size threshold. Probes are reduced to one row per test,
    period and location first (a partial aggregate before the shuffle), then
    to one row per period, so a test probed from everywhere never gathers its
    raw probes in one task.
    """
    t = tests.select(F.col(test).alias("_test"), F.col("expected").alias("_expected"),
                     F.col("timeout_secs").alias("_timeout"), F.col("frequency_secs").alias("_freq"),
                     F.col("failed_location_count").alias("_needed"))
    p = probes.join(t, probes[test] == t["_test"])
    width = F.col("_freq").cast("bigint") * F.lit(1_000_000)
    us = F.unix_micros(F.col(ts))
    start = F.timestamp_micros(us - F.pmod(us, width))
    failed = ~F.coalesce((F.col(status) == F.col("_expected"))
                         & (F.col(duration_ms) <= F.col("_timeout") * F.lit(1000)), F.lit(False))
    per_location = (p.where(F.col(ts).isNotNull())
                     .groupBy(F.col(test), F.col(location), start.alias("period_start"), "_freq", "_needed")
                     .agg(F.count(F.lit(1)).alias("_probes"), F.count_if(failed).alias("_failures")))
    per_period = per_location.groupBy(test, "period_start", "_freq", "_needed").agg(
        F.sum("_probes").alias("probes"),
        F.sum("_failures").alias("failures"),
        F.count(F.lit(1)).alias("locations"),
        F.count_if(F.col("_failures") > 0).alias("failed_locations"))
    return (per_period.where(F.col("failed_locations") >= F.col("_needed"))
                      .select(test, "period_start",
                              (F.col("period_start") + F.make_dt_interval(secs=F.col("_freq"))).alias("period_end"),
                              "probes", "failures", "locations", "failed_locations"))
