import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyops.operators import logs as L
from skyops.plans import logs as P
from tests.compare import assert_same, duck


def split_outside_quotes(line):
    """Brute-force split on ';' outside double quotes, quotes removed, empty as None."""
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == ";" and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [x if x != "" else None for x in out]


def brute_requests(rows):
    got = []
    for r in rows:
        if not r.line.strip():
            continue
        f = split_outside_quotes(r.line)
        if len(f) < 28:
            continue
        t = f[1]
        ts = None
        if t:
            ts = dt.datetime.strptime(t[:26], "%Y-%m-%dT%H:%M:%S.%f")
        addr = f[15]
        ip = addr.rsplit(":", 1)[0] if addr and ":" in addr else addr
        num = lambda x: int(x) if x is not None and x.lstrip("-").isdigit() else None
        got.append((r.account, r.path, r.line_no, ts, f[2], f[3], num(f[4]), num(f[5]), num(f[6]),
                    f[7], f[8], f[10], f[12], ip, f[27], num(f[18]), num(f[20])))
    return got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    lines = spark.read.parquet(os.path.join(tables, "access_logs.parquet"))
    want = Counter(brute_requests(lines.collect()))
    parsed = L.valid_requests(L.parse_access_lines(lines))
    cols = L.REQUEST_COLUMNS + ["request_bytes", "response_bytes"]
    got = Counter(tuple(r) for r in parsed.select(
        *[F.col(c).cast("timestamp_ntz") if c == "request_time" else F.col(c) for c in cols]).collect())
    assert got == want


def test_field_count_handles_quotes_and_truncation(spark):
    df = spark.createDataFrame([('a;"b;c";d',), ('a;"b;c',), ("",), ('1.0;2025-10-20T20',), ('"x";;',)], "line string")
    got = [r[0] for r in df.select(L.field_count(F.col("line"))).collect()]
    assert got == [3, 2, 1, 2, 3]


def test_client_address(spark):
    df = spark.createDataFrame([("10.0.0.1:443",), ("[2001:db8::1]:80",), ("[2001:db8::1]",), ("host",), (None,)], "a string")
    got = [r[0] for r in df.select(L.client_address(F.col("a"))).collect()]
    assert got == ["10.0.0.1", "[2001:db8::1]", "[2001:db8::1]", "host", None]


def test_ingest_volume_matches_sql(spark, sf001):
    assert_same(P.ingest_volume(spark, sf001), duck(sf001), P.INGEST_VOLUME_SQL)


def test_metrics_match_brute_force(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "access_logs.parquet"))
    reqs = brute_requests(lines.collect())
    groups = {}
    for r in reqs:
        if r[3] is None:
            key = (r[0], r[11], None)
        else:
            key = (r[0], r[11], r[3].replace(minute=0, second=0, microsecond=0))
        groups.setdefault(key, []).append(r)
    got = {(r.account, r.service, r.hour.replace(tzinfo=None) if r.hour else None): r
           for r in P.storage_transaction_metrics(spark, odd).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        g = got[k]
        assert g.total_requests == len(rs)
        assert g.pct_success == pytest.approx(100.0 * sum(r[5] in ("Success", "AnonymousSuccess") for r in rs) / len(rs))
        e2e = [r[7] for r in rs if r[7] is not None]
        assert g.avg_e2e_latency == (round(sum(e2e) / len(e2e)) if e2e else None)
        ing = [r[15] for r in rs if r[15] is not None]
        assert g.total_ingress == (sum(ing) if ing else None)


def test_count_with_total(spark, odd):
    rows = {r.status: r.request_count for r in P.count_with_total(spark, odd).collect()}
    lines = spark.read.parquet(os.path.join(odd, "access_logs.parquet")).collect()
    want = Counter(r[5] for r in brute_requests(lines))
    assert rows.pop("Total") == sum(want.values())
    assert rows == dict(want)


def test_ingest_job_reads_one_hour_and_round_trips(spark, sf001):
    got = P.access_log_ingest_job(spark, sf001)
    lines = spark.read.parquet(os.path.join(sf001, "access_logs.parquet"))
    hour = [r for r in lines.collect() if "/2025/10/15/1200/" in r.path]
    want = Counter(tuple(x) for x in (b[:15] for b in brute_requests(hour)))
    have = Counter(tuple(r) for r in got.select(
        *[F.col(c).cast("timestamp_ntz") if c == "request_time" else F.col(c) for c in L.REQUEST_COLUMNS]).collect())
    assert have == want and len(want) > 0


def test_syslog_line(spark):
    df = spark.createDataFrame(
        [(1, "syslog", "Oct  5 01:02:03 host-7 app[42]: click value=1.5"),
         (2, "syslog", "Feb 29 23:59:59 h cron: run"),
         (3, "app", "Oct  5 01:02:03 host-7 app[42]: x"),
         (4, "syslog", "garbage")], "id int, type string, message string")
    rows = {r.id: r for r in L.structure_syslog(df, 2024).collect()}
    assert rows[1].host == "host-7" and rows[1].program == "app" and rows[1].pid == 42
    assert rows[1].syslog_message == "click value=1.5"
    assert rows[1].log_time.astimezone(dt.timezone.utc) == dt.datetime(2024, 10, 5, 1, 2, 3, tzinfo=dt.timezone.utc)
    assert rows[2].pid is None and rows[2].program == "cron"
    assert rows[3].host is None and rows[4].log_time is None


def test_structure_access_logs_covers_every_hour(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "access_logs.parquet"))
    want = Counter(tuple(r[:len(L.REQUEST_COLUMNS)]) for r in brute_requests(lines.collect()))
    out = P.structure_access_logs(spark, odd)
    assert out.columns == L.REQUEST_COLUMNS
    got = Counter(tuple(r) for r in out.select(
        *[F.col(c).cast("timestamp_ntz") if c == "request_time" else F.col(c) for c in L.REQUEST_COLUMNS]).collect())
    assert got == want


@pytest.mark.parametrize("name, sql", [("structure_access_logs", P.STRUCTURE_ACCESS_LOGS_SQL),
                                       ("count_with_total", P.COUNT_WITH_TOTAL_SQL),
                                       ("storage_transaction_metrics", P.TRANSACTION_METRICS_SQL),
                                       ("access_log_ingest_job", P.ACCESS_LOG_INGEST_SQL)])
def test_access_log_queries_match_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert assert_same(getattr(P, name)(spark, tables), duck(tables), sql) > 0
