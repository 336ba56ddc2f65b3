"""Monitoring dashboards over ``metric_samples``.

Each tile of the SQL-database and web-app dashboards is one query: select a
log type and metric, aggregate per key (and time bucket), then threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions.time import ts_literal
from skyops.operators import measure as M
from skyops.operators import search as S
from skyops.session import read_table

SEARCH_COLUMNS = ["log_type", "ts", "resource_id", "metric_name", "average", "server_name",
                  "database_name", "pool_name", "ingested"]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def sql_dashboard_hot_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute buckets where a database's mean DTU consumption is above 95."""
    sqldb = S.search(_samples(spark, tables_dir), "sqldb")
    hot = M.hot_intervals(sqldb, "dtu_consumption_percent", ["resource_id"], 600, 95.0)
    return hot.select("resource_id", "bucket_start", "aggregated_value")


HOT_INTERVALS_SQL = """
SELECT resource_id,
       to_timestamp((epoch_us(ts) // 600000000) * 600) AS bucket_start,
       avg(average) AS aggregated_value
FROM (SELECT DISTINCT * FROM metric_samples
      WHERE log_type = 'sqldb' AND metric_name = 'dtu_consumption_percent') s
WHERE average IS NOT NULL
GROUP BY 1, 2
HAVING avg(average) > 95
"""


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of log type sqldb per server, repeats included (a count tile)."""
    return M.measure_count(S.search(_samples(spark, tables_dir), "sqldb"), ["server_name"])


COUNT_BY_SERVER_SQL = """
SELECT server_name, count(*) AS aggregated_value
FROM metric_samples WHERE log_type = 'sqldb' GROUP BY server_name
"""


def distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct databases per server."""
    return M.measure_distinct(S.search(_samples(spark, tables_dir), "sqldb"), "database_name",
                              ["server_name"])


DISTINCT_DATABASES_SQL = """
SELECT server_name, count(DISTINCT database_name) AS aggregated_value
FROM metric_samples WHERE log_type = 'sqldb' GROUP BY server_name
"""


def peak_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources whose peak CPU percentage is strictly above 90."""
    cpu = S.search(_samples(spark, tables_dir), equals={"metric_name": "cpu_percent"})
    return M.measure_having(cpu.where(F.col("average").isNotNull()), "average", ["resource_id"], 90.0)


PEAK_CPU_ABOVE_SQL = """
SELECT resource_id, max(average) AS aggregated_value
FROM metric_samples WHERE metric_name = 'cpu_percent' AND average IS NOT NULL
GROUP BY resource_id HAVING max(average) > 90
"""


def interval_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean storage percentage per server and database (a chart series)."""
    samples = S.search(_samples(spark, tables_dir), equals={"metric_name": "storage_percent"})
    samples = samples.where(F.col("average").isNotNull())
    keys = ["server_name", "database_name"]
    with_bucket = samples.withColumn("bucket_start", M.bucket_start("ts", 3600))
    unique = M.distinct_rows(with_bucket, [*keys, "bucket_start"])
    return unique.groupBy(*keys, "bucket_start").agg(F.avg("average").alias(M.VALUE))


HOURLY_STORAGE_SQL = """
SELECT server_name, database_name,
       to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS bucket_start,
       avg(average) AS aggregated_value
FROM (SELECT DISTINCT * FROM metric_samples WHERE metric_name = 'storage_percent') s
WHERE average IS NOT NULL
GROUP BY 1, 2, 3
"""


def drill_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Databases under the selected server ``sqlsrv-core-01``."""
    sqldb = S.search(_samples(spark, tables_dir), "sqldb")
    return M.drill_down(sqldb, "server_name", "sqlsrv-core-01", "database_name")


DRILL_DOWN_SQL = """
SELECT DISTINCT database_name FROM metric_samples
WHERE log_type = 'sqldb' AND server_name = 'sqlsrv-core-01' AND database_name IS NOT NULL
"""

HEALTH_BANDS = [(85.0, "Warning"), (90.0, "Error")]


def health_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each database's peak DTU consumption labelled Normal, Warning (>85) or Error (>90)."""
    dtu = S.search(_samples(spark, tables_dir), "sqldb", {"metric_name": "dtu_consumption_percent"})
    peak = M.measure_max(dtu.where(F.col("average").isNotNull()), "average", ["resource_id"])
    return M.band_thresholds(peak, M.VALUE, HEALTH_BANDS, "Normal")


HEALTH_BANDS_SQL = """
SELECT resource_id, max(average) AS aggregated_value,
       CASE WHEN max(average) > 90 THEN 'Error' WHEN max(average) > 85 THEN 'Warning'
            ELSE 'Normal' END AS band
FROM metric_samples
WHERE log_type = 'sqldb' AND metric_name = 'dtu_consumption_percent' AND average IS NOT NULL
GROUP BY resource_id
"""


def summary_with_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web site, total requests and the ordered hourly series behind its sparkline."""
    web = S.search(_samples(spark, tables_dir), "webapp", {"metric_name": "Requests"})
    out = M.summary_with_series(web.where(F.col("average").isNotNull()), "average", ["server_name"], 3600, once=True)
    return out.select("server_name", "total", "series")


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage samples of pooled SQL databases: ``pool_name != 'none'``, nulls excluded."""
    found = S.search(_samples(spark, tables_dir), "sqldb", {"metric_name": "storage_percent"},
                     {"pool_name": "none"})
    return found.select(*SEARCH_COLUMNS)


SEARCH_LOG_SQL = """
SELECT log_type, ts, resource_id, metric_name, average, server_name, database_name, pool_name, ingested
FROM metric_samples
WHERE log_type = 'sqldb' AND metric_name = 'storage_percent' AND pool_name != 'none'
"""

WEB_ERROR_METRICS = ["Http4xx", "Http5xx", "AverageResponseTime"]


def search_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web-app samples of the error and latency metrics."""
    web = S.search(_samples(spark, tables_dir), "webapp")
    return S.search_any(web, "metric_name", WEB_ERROR_METRICS).select(*SEARCH_COLUMNS)


SEARCH_ANY_SQL = """
SELECT log_type, ts, resource_id, metric_name, average, server_name, database_name, pool_name, ingested
FROM metric_samples
WHERE log_type = 'webapp' AND metric_name IN ('Http4xx', 'Http5xx', 'AverageResponseTime')
"""


def search_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose server name matches ``sqlsrv-*-0*``, ignoring case."""
    return S.search_wildcard(_samples(spark, tables_dir), "server_name", "sqlsrv-*-0*").select(*SEARCH_COLUMNS)


SEARCH_WILDCARD_SQL = """
SELECT log_type, ts, resource_id, metric_name, average, server_name, database_name, pool_name, ingested
FROM metric_samples WHERE server_name ILIKE 'sqlsrv-%-0%' ESCAPE '\\'
"""


def search_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples in the 24 hours before 2025-10-31 and anything later."""
    recent = S.search_recent(_samples(spark, tables_dir), "ts", 24 * 3600, ts_literal("2025-10-31T00:00:00Z"))
    return recent.select(*SEARCH_COLUMNS)


SEARCH_RECENT_SQL = """
SELECT log_type, ts, resource_id, metric_name, average, server_name, database_name, pool_name, ingested
FROM metric_samples WHERE ts > TIMESTAMPTZ '2025-10-30 00:00:00+00'
"""


def last_closed_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of the last closed hour before 2025-10-15T13:20Z, i.e. 12:00-13:00."""
    rows = S.last_closed_period(_samples(spark, tables_dir), "ts", "hourly",
                                ts_literal("2025-10-15T13:20:00Z"))
    return rows.select("resource_id", "ts", "metric_name", "average")


LAST_CLOSED_HOUR_SQL = """
SELECT resource_id, ts, metric_name, average FROM metric_samples
WHERE ts >= TIMESTAMPTZ '2025-10-15 12:00:00+00' AND ts < TIMESTAMPTZ '2025-10-15 13:00:00+00'
"""

PORTAL_PREFIX = "https://portal.example.test/#resource"


def default_and_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each database with its pool (``'none'`` when missing) and a portal link."""
    sqldb = S.search(_samples(spark, tables_dir), "sqldb")
    filled = sqldb.select(
        "resource_id",
        F.coalesce(F.col("pool_name"), F.lit("none")).alias("pool"),
    ).distinct()
    return filled.withColumn("link", F.concat(F.lit(PORTAL_PREFIX), F.col("resource_id")))


DEFAULT_AND_LINK_SQL = """
SELECT DISTINCT resource_id, coalesce(pool_name, 'none') AS pool,
       'https://portal.example.test/#resource' || resource_id AS link
FROM metric_samples WHERE log_type = 'sqldb'
"""


SERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM metric_samples
           WHERE log_type = 'webapp' AND metric_name = 'Requests' AND average IS NOT NULL),
b AS (SELECT server_name, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS bucket_start,
             sum(average) AS value
      FROM d GROUP BY 1, 2)
SELECT server_name, sum(value) AS total,
       list({'bucket_start': bucket_start, 'value': value} ORDER BY bucket_start) AS series
FROM b GROUP BY 1
"""


def regional_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and number of orders per customer nation and year of the order.

    Lines are summed per order first, so an order counts once without a
    distinct count over all lines.
    """
    line, order, customer, nation, region = (read_table(spark, tables_dir, t) for t in (
        "lineitem", "orders", "customer", "nation", "region"))
    revenue = F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0.0))
    by_order = line.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum(revenue).alias("revenue"))
    placed = order.where(F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    nations = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey")).select(
        "n_nationkey", F.col("r_name").alias("region_name"), F.col("n_name").alias("nation_name"))
    return (by_order.join(placed, "o_orderkey").join(customer, F.col("o_custkey") == F.col("c_custkey"))
            .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
            .groupBy("region_name", "nation_name", "year")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("revenue").cast("double").alias("revenue")))


REGIONAL_REVENUE_SQL = """
SELECT r_name AS region_name, n_name AS nation_name, CAST(year(o_orderdate) AS INTEGER) AS year,
       count(DISTINCT o_orderkey) AS order_count, coalesce(sum(l_extendedprice * (1 - l_discount)), 0) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate IS NOT NULL GROUP BY ALL
"""
