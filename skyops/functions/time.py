"""Time arithmetic on UTC instants, independent of the session time zone.

Buckets are epoch-aligned half-open intervals ``[start, start + width)``
computed on microseconds since the epoch, so they stay inside whole-stage
code generation and give the same answer whatever ``spark.sql.session.timeZone``
is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` width holding ``ts``."""
    width = F.lit(int(seconds) * MICROS_PER_SECOND)
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, width))


def utc_date(ts) -> Column:
    """UTC calendar day of an instant."""
    us = F.unix_micros(_col(ts))
    day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))


def utc_wall_clock(ts) -> Column:
    """The instant as a zone-less timestamp showing its UTC wall-clock time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_text(ts, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'") -> Column:
    """Render an instant as text in UTC with a datetime pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


def minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(n)), F.lit(0))


def ts_literal(text: str) -> Column:
    """A timestamp literal from ISO text with an explicit offset, e.g. ``2025-10-15T00:00:00Z``."""
    return F.lit(text).cast("timestamp")
