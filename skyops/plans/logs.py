"""Storage access log jobs over ``access_logs``: ingestion, metrics and volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyops.operators import logs as L
from skyops.operators import measure as M
from skyops.sources import files
from skyops.session import read_table, run_dir

ACCESS_LOG_TYPE = "StorageAccessLog"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.valid_requests(L.parse_access_lines(read_table(spark, tables_dir, "access_logs")))


def _field_sql(i: int) -> str:
    """DuckDB text of access log field ``i``: split on ';' outside quotes, quotes removed, empty as null."""
    raw = f"""regexp_extract(line, '^(?:(?:"[^"]*"|[^;"]*);){{{i}}}("[^"]*"|[^;"]*)', 1)"""
    return f"""nullif(regexp_replace({raw}, '^"(.*)"$', '\\1'), '')"""


# Readable access log lines as typed requests, stated in DuckDB SQL: non-blank
# lines with at least 28 fields counted outside quotes.
ACCESS_REQUESTS_CTE = f"""
l AS (
  SELECT account, path, line_no, line,
         length(regexp_replace(line, '"[^"]*("|$)', '', 'g'))
           - length(replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ';', '')) + 1 AS n_fields
  FROM access_logs WHERE trim(line) <> ''),
requests AS (
  SELECT account, path, line_no,
         TRY_CAST(regexp_replace({_field_sql(1)}, '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ) AS request_time,
         {_field_sql(2)} AS operation, {_field_sql(3)} AS request_status,
         TRY_CAST({_field_sql(4)} AS INTEGER) AS status_code, TRY_CAST({_field_sql(5)} AS INTEGER) AS e2e_latency,
         TRY_CAST({_field_sql(6)} AS INTEGER) AS server_latency, {_field_sql(7)} AS auth_type,
         {_field_sql(8)} AS requester, {_field_sql(10)} AS service, {_field_sql(12)} AS resource,
         CASE WHEN contains({_field_sql(15)}, ':') AND NOT suffix({_field_sql(15)}, ']') THEN regexp_extract({_field_sql(15)}, '^(.*):[^:]*$', 1)
              ELSE {_field_sql(15)} END AS client_ip,
         {_field_sql(27)} AS user_agent,
         TRY_CAST({_field_sql(18)} AS BIGINT) AS request_bytes, TRY_CAST({_field_sql(20)} AS BIGINT) AS response_bytes
  FROM l WHERE n_fields >= 28)
"""


def structure_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable access log line as a typed request row, over all hours.

    Blank lines are skipped; lines with too few fields are left out here and
    are what the ingestion job quarantines.
    """
    return _requests(spark, tables_dir).select(*L.REQUEST_COLUMNS)


STRUCTURE_ACCESS_LOGS_SQL = "WITH " + ACCESS_REQUESTS_CTE + "SELECT " + ", ".join(L.REQUEST_COLUMNS) + " FROM requests"


def count_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable requests per status, plus a 'Total' row holding their sum."""
    requests = _requests(spark, tables_dir).select(F.col("request_status").alias("status"))
    return M.count_with_total(requests, "status", out="request_count")


COUNT_WITH_TOTAL_SQL = "WITH " + ACCESS_REQUESTS_CTE + """
SELECT CASE WHEN grouping(request_status) = 1 THEN 'Total' ELSE request_status END AS status,
       count(*) AS request_count
FROM requests GROUP BY ROLLUP (request_status)
"""


def storage_transaction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly transaction metrics per storage account and service."""
    return L.transaction_metrics(_requests(spark, tables_dir))


TRANSACTION_METRICS_SQL = "WITH " + ACCESS_REQUESTS_CTE + """
SELECT account, service, time_bucket(INTERVAL 1 HOUR, request_time) AS hour, count(*) AS total_requests,
       100.0 * count(*) FILTER (WHERE request_status IN ('Success', 'AnonymousSuccess')) / count(*) AS pct_success,
       100.0 * count(*) FILTER (WHERE request_status = 'ThrottlingError') / count(*) AS pct_throttling_error,
       100.0 * count(*) FILTER (WHERE request_status = 'AuthorizationError') / count(*) AS pct_authorization_error,
       CAST(round_even(avg(e2e_latency), 0) AS INTEGER) AS avg_e2e_latency,
       CAST(round_even(avg(server_latency), 0) AS INTEGER) AS avg_server_latency,
       sum(request_bytes) AS total_ingress, sum(response_bytes) AS total_egress
FROM requests GROUP BY ALL
"""


def ingest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files and their size in KB per storage account."""
    return L.ingest_volume(read_table(spark, tables_dir, "access_logs"))


INGEST_VOLUME_SQL = """
WITH f AS (SELECT account, path, sum(octet_length(encode(line)) + 1) AS b FROM access_logs GROUP BY 1, 2)
SELECT account, count(*) AS file_count, CAST(sum(round_even(b / 1024.0, 0)) AS BIGINT) AS size_kb
FROM f GROUP BY account
"""


def access_log_ingest(spark: SparkSession, lines: DataFrame, now: dt.datetime, out: str,
                      services: list[str] | None = None) -> DataFrame:
    """Ingest the previous hour's access log lines as typed request rows.

    Only lines whose file lies in the hour folder before ``now``'s hour are
    read. Readable rows are written as JSON Lines under the access log type,
    at most 5,000 per file; lines with too few fields go to ``out/quarantine``.
    The written requests are read back and returned.
    """
    parsed = L.parse_access_lines(files.log_hour_lines(lines, files.hour_folder(now), services=services))
    L.rejected_lines(parsed).select("account", "path", "line_no", "line").write.parquet(f"{out}/quarantine")
    requests = L.valid_requests(parsed).select(*L.REQUEST_COLUMNS)
    files.write_json_batches(requests, f"{out}/batches", ACCESS_LOG_TYPE, max_rows=5000)
    schema = StructType([f for f in requests.schema.fields])
    return files.read_json_batches(spark, f"{out}/batches", ACCESS_LOG_TYPE, schema)


def access_log_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access log ingestion run at 2025-10-15T13:20Z (reads the 12:00 hour)."""
    now = dt.datetime(2025, 10, 15, 13, 20, tzinfo=dt.timezone.utc)
    return access_log_ingest(spark, read_table(spark, tables_dir, "access_logs"), now,
                             run_dir(spark, "access_log_ingest"))


ACCESS_LOG_INGEST_SQL = "WITH " + ACCESS_REQUESTS_CTE + "SELECT " + ", ".join(L.REQUEST_COLUMNS) + """
FROM requests WHERE regexp_matches(path, '^[^/]+/2025/10/15/1200/')
"""


def type_transaction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed per-minute transaction metrics of September and October 2025."""
    return L.type_transaction_metrics(read_table(spark, tables_dir, "storage_metrics"), "20250901T0000", "20251031T2359")
