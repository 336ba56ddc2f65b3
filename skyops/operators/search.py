"""Log search: select a record kind and narrow it with terms.

All predicates are plain column expressions, so Catalyst pushes the simple
ones (equality, ranges, ``IN``, prefixes) into the Parquet scan and prunes the
columns nobody reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyops.functions.time import MICROS_PER_SECOND, bucket_start


def _and_all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def search(df: DataFrame, log_type: str | None = None,
           equals: Mapping[str, object] | None = None,
           not_equals: Mapping[str, object] | None = None,
           log_type_col: str = "log_type") -> DataFrame:
    """Rows of one log type whose fields pass every ``=`` and ``!=`` term.

    No terms selects every row. Comparison is exact; a null field fails both
    an equality and an inequality test (``'none'`` is an ordinary string).
    """
    conds: list[Column] = []
    if log_type is not None:
        conds.append(F.col(log_type_col) == F.lit(log_type))
    for name, value in (equals or {}).items():
        conds.append(F.col(name) == F.lit(value))
    for name, value in (not_equals or {}).items():
        conds.append(F.col(name) != F.lit(value))
    return df.where(_and_all(conds)) if conds else df


def search_any(df: DataFrame, col: str, values: Iterable[object]) -> DataFrame:
    """Rows whose ``col`` equals any of ``values`` (``Field=a OR b OR c``)."""
    return df.where(F.col(col).isin(list(values)))


def wildcard_to_like(pattern: str) -> str:
    """Translate a ``*`` wildcard into a LIKE pattern in which nothing else is special."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")


def search_wildcard(df: DataFrame, col: str, pattern: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose whole ``col`` matches ``pattern``, ``*`` standing for any run of characters."""
    like = wildcard_to_like(pattern)
    c = F.col(col)
    return df.where(c.ilike(like) if ignore_case else c.like(like))


def search_recent(df: DataFrame, ts: str, lookback_seconds: int, now: Column) -> DataFrame:
    """Rows strictly after ``now - lookback``; later rows, even past ``now``, stay."""
    cutoff = F.timestamp_micros(F.unix_micros(now) - F.lit(int(lookback_seconds) * MICROS_PER_SECOND))
    return df.where(F.col(ts) > cutoff)


def filter_optional(df: DataFrame, **criteria) -> DataFrame:
    """Each non-null argument adds an equality test; a null argument adds none."""
    conds = [F.col(k) == F.lit(v) for k, v in criteria.items() if v is not None]
    return df.where(_and_all(conds)) if conds else df


def search_text(df: DataFrame, cols: list[str], needle: str | None,
                live: Column | None = None) -> DataFrame:
    """Rows where any of ``cols`` contains ``needle`` literally (case-sensitive).

    ``%`` and ``_`` are plain characters; a null needle matches nothing and a
    null column does not match. ``live`` restricts to, e.g., non-deleted rows.
    """
    if needle is None:
        return df.where(F.lit(False))
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c).contains(F.lit(needle)), F.lit(False))
    if live is not None:
        cond = cond & live
    return df.where(cond)


ALL_EVENT_TYPES = 32767


def filter_events(df: DataFrame, start: Column, end: Column, mask: int,
                  ts: str = "occurred", type_col: str = "event_type") -> DataFrame:
    """Events with ``start <= ts <= end`` whose type shares a bit with ``mask``.

    ``mask = 32767`` keeps every type, type 0 included.
    """
    cond = F.col(ts).between(start, end)
    if mask != ALL_EVENT_TYPES:
        cond = cond & (F.col(type_col).bitwiseAND(F.lit(int(mask))) != 0)
    return df.where(cond)


def find_by_name(df: DataFrame, name: Column | str, include_deleted: bool,
                 name_col: str = "name", state_col: str = "state",
                 deleted_state: str = "Deleted") -> DataFrame:
    """Live rows named ``name``; with ``include_deleted`` also its tombstones.

    A tombstone name is the name, any one character, then ``[...]``.
    ``name`` may be a column (for example a scalar subquery) or a string.
    """
    needle = F.lit(name) if isinstance(name, str) else name
    n = F.col(name_col)
    cond = (n == needle) & (F.col(state_col) != F.lit(deleted_state))
    if include_deleted:
        escaped = needle
        for a, b in (("\\", "\\\\"), ("%", "\\%"), ("_", "\\_")):
            escaped = F.replace(escaped, F.lit(a), F.lit(b))
        pattern = F.concat(escaped, F.lit("_[%]"))
        cond = cond | F.like(n, pattern)
    return df.where(cond)


def filter_present(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed column is non-null (such as rows holding a lock)."""
    return df.where(_and_all([F.col(c).isNotNull() for c in cols]))


def last_closed_period(df: DataFrame, ts: str, grain: str, now: Column) -> DataFrame:
    """Rows of the last closed collection period before ``now``.

    ``hourly``: from two hours back to one, both truncated to the hour, as
    ``[start, end)``. ``daily``: yesterday (UTC). ``quarter_hour``: the previous
    quarter hour as ``(start, end]`` so that consecutive runs never overlap.
    """
    seconds = {"hourly": 3600, "daily": 86400, "quarter_hour": 900}.get(grain)
    if seconds:
        end = bucket_start(now, seconds)
        start = bucket_start(F.timestamp_micros(F.unix_micros(end) - 1), seconds)
        if grain == "quarter_hour":
            return df.where((F.col(ts) > start) & (F.col(ts) <= end))
        return df.where((F.col(ts) >= start) & (F.col(ts) < end))
    raise ValueError(f"unknown grain {grain!r}")


def drop_metrics(points: DataFrame, field_globs: list[str], tag_values: Mapping[str, str],
                 tag_keys: list[str], fields: str = "fields", tags: str = "tags") -> DataFrame:
    """Drop fields by glob, whole points by tag value, and tags by key.

    ``fields`` is a ``map<string,double>`` and ``tags`` a ``map<string,string>``.
    Points left with no field are dropped too.
    """
    out = points
    if field_globs:
        def keep(k, v):
            cond = F.lit(True)
            for g in field_globs:
                cond = cond & ~k.like(wildcard_to_like(g))
            return cond
        out = out.withColumn(fields, F.map_filter(F.col(fields), keep))
    for key, value in tag_values.items():
        out = out.where(F.coalesce(F.try_element_at(F.col(tags), F.lit(key)) != F.lit(value), F.lit(True)))
    if tag_keys:
        out = out.withColumn(tags, F.map_filter(F.col(tags), lambda k, v: ~k.isin(list(tag_keys))))
    return out.where(F.size(F.col(fields)) > 0)
