"""Builders of small hand-made inputs for the tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from eventide.sources import tables as src

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def event(event_id, time, event_type="click", user_id="u1", session_id="s1", page="/", properties=None,
          value=None, ip_address="10.0.0.1", user_agent="agent"):
    if value is not None and not isinstance(value, decimal.Decimal):
        value = decimal.Decimal(str(value))
    return (event_id, time, event_type, user_id, session_id, page, properties, value, ip_address, user_agent)


def events_df(spark, rows):
    return spark.createDataFrame(rows, src.EVENTS)


def metric(time, name, value, tags=None, dimensions=None):
    return (time, name, decimal.Decimal(str(value)), tags, dimensions)


def metrics_df(spark, rows):
    return spark.createDataFrame(rows, src.METRICS)


def request(request_id, route, body, received_at=None, ip="10.0.0.9", agent="made-up-agent/1.0"):
    return (request_id, received_at or ts(2026, 11, 30, 12, 0, 0), route, ip, agent, body)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, src.REQUESTS)


def random_events(n=3000, seed=7, users=12, pages=6, start=ts(2026, 11, 20), span_s=5 * 86400):
    """Made-up events with clustered times per user, NULLs and repeated copies."""
    rnd = random.Random(seed)
    rows = []
    t_user = {f"u{i}": start + dt.timedelta(seconds=rnd.randint(0, 3600)) for i in range(users)}
    for i in range(1, n + 1):
        u = f"u{rnd.randint(0, users - 1)}"
        gap = rnd.choice([1, 5, 30, 300, 1799, 1800, 1801, 3600, 7200])
        t_user[u] = t_user[u] + dt.timedelta(seconds=gap, microseconds=rnd.randint(0, 999))
        t = t_user[u]
        page = None if rnd.random() < 0.1 else f"/p/{rnd.randint(0, pages)}"
        uid = None if rnd.random() < 0.05 else u
        sid = None if rnd.random() < 0.05 else f"{u}-s{int((t - start).total_seconds() // 7200)}"
        et = rnd.choice(["page_view", "click", "add_to_cart", "purchase", "error", "api_call"])
        val = None if rnd.random() < 0.3 else decimal.Decimal(rnd.randint(-500, 50000)) / 100
        rows.append(event(i, t, et, uid, sid, page, None, val))
        if rnd.random() < 0.02:
            rows.append(rows[-1])
    return rows
