"""Raw log lines to typed rows: storage access logs and syslog.

Parsing is built-in column expressions only -- ``from_csv`` splits a line on
``;`` outside double quotes and removes the quotes, regular expressions pick
syslog fields -- so each line is handled inside whole-stage code generation
with no Python worker and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Access log fields: 30 per line; a line needs at least this many to be read.
ACCESS_LOG_FIELDS = 30
MIN_FIELDS = 28

_CSV_SCHEMA = ", ".join(f"f{i} string" for i in range(ACCESS_LOG_FIELDS + 2))
# '"' quotes a field that may hold ';'; no escape character; empty fields come back null.
_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": "\u0000", "mode": "PERMISSIVE"}


def field_count(line: Column) -> Column:
    """Number of ``;``-separated fields outside double quotes.

    Quoted runs -- including one left open by a truncated line -- are removed
    first, then the remaining separators are counted.
    """
    bare = F.regexp_replace(line, r'"[^"]*("|$)', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(";"), F.lit(""))) + F.lit(1)


def client_address(addr: Column) -> Column:
    """The address without its port: the text before the last ``:``.

    ``[ipv6]:port`` keeps the bracketed address; ``[ipv6]`` and text with no ``:`` are kept.
    """
    return F.when(addr.contains(":") & ~addr.endswith("]"), F.regexp_extract(addr, r"^(.*):[^:]*$", 1)).otherwise(addr)


def seven_digit_time(text: Column) -> Column:
    """ISO 8601 UTC text with seven fractional digits to a timestamp (the 7th digit dropped)."""
    six = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    return F.try_to_timestamp(six, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def parse_access_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("account", "path", "line_no")) -> DataFrame:
    """Split access log lines into typed columns.

    Adds ``n_fields`` and ``blank``; callers keep rows with ``n_fields >= 28``
    and reject the other non-blank ones. Zero-based field positions: 1 request
    time, 2 operation, 3 request status, 4 status code, 5 end-to-end latency,
    6 server latency, 7 auth type, 8 requester, 10 service, 12 resource,
    15 client address, 18 request bytes, 20 response bytes, 27 user agent.
    """
    p = F.from_csv(F.col(line), _CSV_SCHEMA, _CSV_OPTIONS)

    def f(i: int) -> Column:
        return p[f"f{i}"]

    return lines.select(
        *keep,
        F.col(line),
        (F.trim(F.col(line)) == "").alias("blank"),
        field_count(F.col(line)).alias("n_fields"),
        seven_digit_time(f(1)).alias("request_time"),
        f(2).alias("operation"),
        f(3).alias("request_status"),
        f(4).try_cast("int").alias("status_code"),
        f(5).try_cast("int").alias("e2e_latency"),
        f(6).try_cast("int").alias("server_latency"),
        f(7).alias("auth_type"),
        f(8).alias("requester"),
        f(10).alias("service"),
        f(12).alias("resource"),
        client_address(f(15)).alias("client_ip"),
        f(18).try_cast("bigint").alias("request_bytes"),
        f(20).try_cast("bigint").alias("response_bytes"),
        f(27).alias("user_agent"),
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Parsed lines with enough fields to be read."""
    return parsed.where(~F.col("blank") & (F.col("n_fields") >= MIN_FIELDS))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank lines with too few fields, kept whole for quarantine."""
    return parsed.where(~F.col("blank") & (F.col("n_fields") < MIN_FIELDS))


REQUEST_COLUMNS = ["account", "path", "line_no", "request_time", "operation", "request_status",
                   "status_code", "e2e_latency", "server_latency", "auth_type", "requester", "service",
                   "resource", "client_ip", "user_agent"]


def transaction_metrics(requests: DataFrame, interval_seconds: int = 3600) -> DataFrame:
    """Hourly transaction metrics per account and service.

    Percentages of successful, throttled and unauthorised requests, mean
    latencies rounded half to even, and total ingress and egress bytes. One
    grouped aggregate; partial aggregation keeps a hot account cheap.
    """
    from skyops.functions.time import bucket_start
    s = F.col("request_status")
    total = F.count(F.lit(1))

    def pct(cond: Column) -> Column:
        return F.lit(100.0) * F.count_if(F.coalesce(cond, F.lit(False))) / total

    return requests.groupBy("account", "service", bucket_start("request_time", interval_seconds).alias("hour")).agg(
        total.alias("total_requests"),
        pct(s.isin("Success", "AnonymousSuccess")).alias("pct_success"),
        pct(s == "ThrottlingError").alias("pct_throttling_error"),
        pct(s == "AuthorizationError").alias("pct_authorization_error"),
        F.bround(F.avg("e2e_latency"), 0).cast("int").alias("avg_e2e_latency"),
        F.bround(F.avg("server_latency"), 0).cast("int").alias("avg_server_latency"),
        F.sum("request_bytes").alias("total_ingress"),
        F.sum("response_bytes").alias("total_egress"),
    )


def ingest_volume(lines: DataFrame, by: str = "account") -> DataFrame:
    """File count and size per ``by``; each file's bytes are rounded to whole KB (half to even) first.

    A file is a distinct ``(by, path)``; its size is the UTF-8 length of each
    line plus a newline. Two aggregates: per file, then per account.
    """
    per_file = (lines.groupBy(by, "path")
                     .agg(F.sum(F.octet_length("line") + F.lit(1)).alias("_bytes")))
    return per_file.groupBy(by).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum(F.bround(F.col("_bytes") / F.lit(1024.0), 0)).cast("bigint").alias("size_kb"))


SYSLOG_PATTERN = r"^([A-Z][a-z]{2}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) ([^\s\[:]+)(?:\[(\d+)\])?: ?(.*)$"


def structure_syslog(df: DataFrame, year: int, message: str = "message", type_col: str = "type",
                     time_col: str = "log_time") -> DataFrame:
    """For rows of type ``syslog``, lift time, host, program, optional pid and message out of the text.

    Syslog text carries no year, so ``year`` supplies it; the time is read as
    UTC. Rows of other types, and lines that do not match, keep nulls.
    """
    is_syslog = F.col(type_col) == "syslog"

    def part(i: int) -> Column:
        return F.when(is_syslog, F.nullif(F.regexp_extract(F.col(message), SYSLOG_PATTERN, i), F.lit("")))

    stated = F.concat_ws(" ", F.lit(str(year)), part(1), part(2), part(3))
    local = F.try_to_timestamp(stated, F.lit("yyyy MMM d HH:mm:ss")).cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit("UTC"), F.current_timezone(), local).cast("timestamp")
    return df.select(
        "*",
        F.when(part(1).isNotNull(), utc).alias(time_col),
        part(4).alias("host"),
        part(5).alias("program"),
        part(6).cast("int").alias("pid"),
        F.when(part(1).isNotNull(), F.regexp_extract(F.col(message), SYSLOG_PATTERN, 7)).alias("syslog_message"),
    )


TRANSACTION_TABLES = "$MetricsMinutePrimaryTransactions"
METRIC_TOTALS = ("total_requests", "total_billable_requests", "total_ingress", "total_egress")
METRIC_LATENCIES = ("average_e2e_latency", "average_server_latency")
METRIC_SHARES = ("percent_success", "percent_throttling_error", "percent_network_error", "percent_timeout_error",
                 "sas_authorization_error", "percent_authorization_error", "percent_client_other_error",
                 "percent_server_other_error")


def type_transaction_metrics(metrics: DataFrame, start: str, end: str) -> DataFrame:
    """Typed rows of the per-minute transaction metrics of all users, for keys from ``start`` to ``end``.

    The service is the end of the table's name and ``ts`` the partition key, a
    UTC minute. Totals are text: anything but a whole number that fits gives
    null. Latencies are rounded, halves to the even number.
    """
    key = F.col("partition_key")
    tables = [TRANSACTION_TABLES + service for service in ("Blob", "Table", "Queue", "File")]
    kept = metrics.where((F.col("row_key") == "user;All") & F.col("table_name").isin(tables) & key.between(start, end))
    total = lambda c: F.regexp_extract(c, r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("bigint").alias(c)
    minute = F.when(key.rlike("^[0-9]{8}T[0-9]{4}$"), F.try_to_timestamp(
        F.concat(key, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmX")))
    return kept.select(
        "account", F.substring("table_name", len(TRANSACTION_TABLES) + 1, 5).alias("service"), minute.alias("ts"),
        *(total(c) for c in METRIC_TOTALS), F.col("availability").cast("float").alias("availability"),
        *(F.bround(c, 0).try_cast("int").alias(c) for c in METRIC_LATENCIES),
        *(F.col(c).cast("float").alias(c) for c in METRIC_SHARES))
