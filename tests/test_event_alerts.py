"""Alert rules on event metrics against a minute-by-minute calculation, and a page report with one very long session."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from eventide.operators import behavior
from eventide.operators.event_alerts import event_metric_history, impact
from eventide.session import use_utc
from eventide.sources import tables as src

START = datetime(2026, 9, 1, tzinfo=timezone.utc)
TICKS = 600


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events of a few users over ten hours, some at whole minutes, with a quiet time in between."""
    use_utc(spark)
    r = random.Random(2)
    rows = []
    for k in range(700):
        minute = r.choice([r.randint(-20, 250), r.randint(330, TICKS + 10)])
        rows.append((k, START + timedelta(minutes=minute, seconds=r.choice([0, 1, 30, 59])), r.choice(["page_view", "error", "click", "Error"]), r.choice(["a", "b", "c", "d", None])))
    return rows, spark.createDataFrame(rows, "event_id long, time timestamp, event_type string, user_id string")


def test_event_rules_equal_minute_by_minute(spark, events):
    rows, frame = events
    names = ["pageviews", "unique_visitors", "active_users", "error_rate", "cpu"]
    rules = [(10 * i + 3 * j + k, "x", name, cond, limit, w, True, None, None) for i, name in enumerate(names)
             for j, cond in enumerate(["greater_than", "less_than_or_equal", "above"]) for k, (limit, w) in enumerate([(2, 5), (1, 30), (30, 1)])]
    rules.append((99, "x", "pageviews", "greater_than", 0, 5, False, None, None))
    rules = [(*r[:4], Decimal(r[4]), *r[5:]) for r in rules]
    expected = set()
    for number, _, name, cond, limit, w, on, *_ in rules:
        if not on or name == "cpu":
            continue
        open_ = None
        for k in range(1, TICKS + 1):
            t = START + timedelta(minutes=k)
            near = [e for e in rows if t - timedelta(minutes=w) < e[1] <= t]
            value = {"pageviews": sum(e[2] == "page_view" for e in near), "error_rate": 100 * sum(e[2] == "error" for e in near) / len(near) if near else None}.get(
                name, len({e[3] for e in near} - {None}) if name in ("unique_visitors", "active_users") else None)
            fires = value is not None and (value > limit if cond == "greater_than" else value <= limit if cond == "less_than_or_equal" else False)
            if fires and open_ is None:
                open_ = (number, t, float(value))
            elif not fires and open_:
                expected.add((*open_, t))
                open_ = None
        if open_:
            expected.add((*open_, None))
    got = event_metric_history(spark.createDataFrame(rules, src.RULES), frame, START + timedelta(minutes=1), START + timedelta(minutes=TICKS)).collect()
    utc = lambda t: t and t.astimezone(timezone.utc)
    assert {(r.alert_id, utc(r.triggered_at), r.metric_value, utc(r.resolved_at)) for r in got} == expected
    assert len(got) == len(expected) > 50


def test_overlapping_episodes_count_all_their_events(spark, events):
    rows, frame = events
    spans = [(1, 10, 200), (2, 10, 200), (3, 100, 101), (4, 280, 300), (5, 400, None)]
    at = lambda m: None if m is None else START + timedelta(minutes=m)
    history = spark.createDataFrame([(i, at(a), at(b)) for i, a, b in spans], "alert_id long, triggered_at timestamp, resolved_at timestamp")
    got = {r.alert_id: tuple(r[3:]) for r in impact(history, frame, at(TICKS)).collect()}
    for i, a, b in spans:
        b = b or TICKS
        during, before = ([e for e in rows if at(x) <= e[1] < at(y)] for x, y in ((a, b), (2 * a - b, a)))
        errors = [[e for e in part if e[2] == "error"] for part in (during, before)]
        assert got[i] == (len(during), len(errors[0]), len({e[3] for e in errors[0]} - {None}), len(before), len(errors[1]))


def test_pages_of_a_long_session_are_paired_in_parts(spark):
    r = random.Random(3)
    visits = [("long", f"/{k}") for k in range(60)] + [(f"s{r.randint(0, 40)}", f"/{r.randint(0, 30)}") for _ in range(200)]
    frame = spark.createDataFrame(visits, "session_id string, page string")
    assert sorted(behavior.related_pages(frame, at_once=7).collect()) == sorted(behavior.related_pages(frame).collect())
