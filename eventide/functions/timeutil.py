"""Time expressions: periods, buckets and trailing or closed windows.

A report is always evaluated "as of" one instant passed in by the caller, never the
wall clock, so reruns give the same answer.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket origin: Monday 2000-01-03 00:00:00 UTC, in microseconds since the epoch.
# Buckets of any width are aligned to it, so 7-day buckets start on Mondays.
BUCKET_ORIGIN_MICROS = 946857600000000

_UNITS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 7 * 86400}
_SHORTHAND = re.compile(r"^\s*(\d+)\s*([smhdw])\s*$")


def period(value: str | timedelta) -> timedelta:
    """A length of time given as a ``timedelta`` or a strict ``<n><s|m|h|d|w>`` string."""
    if isinstance(value, timedelta):
        return value
    m = _SHORTHAND.match(value)
    if not m:
        raise ValueError(f"period must look like 30s, 5m, 24h, 7d or 2w, not {value!r}")
    return timedelta(seconds=int(m.group(1)) * _UNITS[m.group(2)])


def instant(value: datetime | str) -> datetime:
    """A UTC instant from an aware or naive (taken as UTC) datetime or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def micros(value: timedelta) -> int:
    return (value.days * 86400 + value.seconds) * 1_000_000 + value.microseconds


def ts(value: datetime | str) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(instant(value))


def bucket(width: str | timedelta, col: str | Column = "time") -> Column:
    """Start of the ``width``-wide bucket holding ``col``, buckets aligned to Monday 2000-01-03 UTC."""
    w = micros(period(width))
    if w <= 0:
        raise ValueError("bucket width must be positive")
    u = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(u - F.pmod(u - F.lit(BUCKET_ORIGIN_MICROS), F.lit(w)))


def day_start(col: str | Column = "time") -> Column:
    """Midnight UTC of the day holding ``col``, as a timestamp."""
    return F.date_trunc("day", F.col(col) if isinstance(col, str) else col)


def trailing(col: str | Column, length: str | timedelta, as_of: datetime | str) -> Column:
    """``as_of - length < col <= as_of``: a trailing window, strict at its lower end."""
    c = F.col(col) if isinstance(col, str) else col
    hi = instant(as_of)
    return (c > F.lit(hi - period(length))) & (c <= F.lit(hi))


def closed_range(col: str | Column, start: datetime | str, end: datetime | str) -> Column:
    """``start <= col <= end``, both ends inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(instant(start)), F.lit(instant(end)))


def aged_under(col: str | Column, seconds: int, as_of: datetime | str) -> Column:
    """``0 <= as_of - col < seconds``: rows at most ``seconds`` old, none from after ``as_of``."""
    c = F.col(col) if isinstance(col, str) else col
    hi = instant(as_of)
    return (c <= F.lit(hi)) & (c > F.lit(hi - timedelta(seconds=seconds)))


def relative_bound(text: str, as_of: datetime | str) -> datetime:
    """Resolve ``now`` or ``now-<n><unit>`` against ``as_of``; absolute times are refused."""
    t = text.strip()
    base = instant(as_of)
    if t == "now":
        return base
    if t.startswith("now-"):
        return base - period(t[4:])
    raise ValueError(f"time bound must be 'now' or 'now-<n><unit>', not {text!r}")
