"""The ingest rules agree with a plain-Python reading of the same rules over every
request of the stored request logs (accept / reject and the stored fields)."""

import decimal
import json
import re

import pytest

from conftest import data_dir
from eventide.operators import ingest as ig
from eventide.sources import tables as src

NUM_TEXT = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


class Repeated(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated()
    return dict(pairs)


def _bad_constant(_):
    raise ValueError("not JSON")


def strict(body):
    """Parsed body, or None when it is not JSON or repeats a key."""
    if body is None:
        return None
    try:
        return json.loads(body, object_pairs_hook=_pairs, parse_constant=_bad_constant)
    except (ValueError, Repeated, RecursionError):
        return None


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def str_ok(x, n):
    return isinstance(x, str) and 1 <= len(x) <= n


def event_ok(o):
    if not isinstance(o, dict) or set(o) - set(ig.EVENT_KEYS) or "event_type" not in o:
        return False
    if not str_ok(o["event_type"], 50):
        return False
    for k, n in (("user_id", 100), ("session_id", 100), ("page", 255)):
        if k in o and not str_ok(o[k], n):
            return False
    if "value" in o and not (is_num(o["value"]) or (isinstance(o["value"], str) and NUM_TEXT.match(o["value"]))):
        return False
    if "properties" in o and not isinstance(o["properties"], dict):
        return False
    return True


def route_ok(route, body):
    o = strict(body)
    if route == ig.ROUTE_EVENT:
        return event_ok(o)
    if route == ig.ROUTE_BATCH:
        return (isinstance(o, dict) and isinstance(o.get("events"), list) and 1 <= len(o["events"]) <= 1000
                and all(event_ok(i) for i in o["events"]))
    if route == ig.ROUTE_METRIC:
        if not isinstance(o, dict) or not str_ok(o.get("metric_name"), 100) or o.get("metric_value") is None:
            return False
        v = o["metric_value"]
        return is_num(v) or (isinstance(v, str) and bool(NUM_TEXT.match(v)))
    if route == ig.ROUTE_LENIENT:
        try:
            return isinstance(json.loads(body, parse_constant=_bad_constant), dict)
        except (ValueError, TypeError, RecursionError):
            return False
    if route == ig.ROUTE_RULE:
        if not isinstance(o, dict):
            return False
        if not (str_ok(o.get("name"), 100) and str_ok(o.get("metric_name"), 100) and str_ok(o.get("condition"), 20)):
            return False
        t, w = o.get("threshold"), o.get("window_minutes")
        t_ok = is_num(t) or (isinstance(t, str) and bool(NUM_TEXT.match(t)))
        w_ok = (isinstance(w, int) and not isinstance(w, bool)) or (isinstance(w, str) and bool(INT_TEXT.match(w)))
        return t_ok and w_ok
    return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_matches_plain_reading(spark, scale):
    req = src.requests(spark, data_dir(scale))
    got = {r["request_id"]: (r["status"], r["rows_written"]) for r in ig.request_status(req).collect()}
    diffs = []
    for r in req.collect():
        ok = route_ok(r["route"], r["body"])
        rows = 0
        if ok:
            rows = len(json.loads(r["body"])["events"]) if r["route"] == ig.ROUTE_BATCH else 1
        want = ("accepted" if ok else "rejected", rows)
        if got[r["request_id"]] != want:
            diffs.append((r["request_id"], r["route"], r["body"][:120], got[r["request_id"]], want))
    assert not diffs, diffs[:5]


def _dec(x):
    return decimal.Decimal(str(x).strip()).quantize(decimal.Decimal("1e-9"), rounding=decimal.ROUND_HALF_UP)


def test_single_event_fields_match_plain_reading(spark):
    req = src.requests(spark, data_dir("sf0.01"))
    rows = {r["request_id"]: r for r in ig.single_events(req).filter("reason is null").collect()}
    for r in req.filter(f"route = '{ig.ROUTE_EVENT}'").collect():
        if not route_ok(r["route"], r["body"]):
            continue
        o = json.loads(r["body"])
        got = rows[r["request_id"]]
        assert got["event_type"] == o["event_type"] and got["user_id"] == o.get("user_id")
        assert got["page"] == o.get("page") and got["session_id"] == o.get("session_id")
        want_v = None if "value" not in o else _dec(o["value"])
        if want_v is not None and want_v == 0:
            want_v = None
        assert got["value"] == want_v, (r["body"], got["value"])
        assert json.loads(got["properties"]) == o.get("properties", {})
        assert got["user_agent"] == (None if r["user_agent"] == "" else r["user_agent"])


def test_metric_fields_match_plain_reading(spark):
    req = src.requests(spark, data_dir("sf0.01"))
    rows = {r["request_id"]: r for r in ig.metric_requests(req).filter("reason is null").collect()}
    for r in req.filter(f"route = '{ig.ROUTE_METRIC}'").collect():
        if not route_ok(r["route"], r["body"]):
            continue
        o = json.loads(r["body"])
        got = rows[r["request_id"]]
        assert got["metric_name"] == o["metric_name"]
        assert got["metric_value"] == _dec(o["metric_value"]), (r["body"], got["metric_value"])
        for k in ("tags", "dimensions"):
            assert json.loads(got[k]) == (o.get(k) if o.get(k) is not None else {})


def test_lenient_fields_match_plain_reading(spark):
    req = src.requests(spark, data_dir("sf0.01"))
    rows = {r["request_id"]: r for r in ig.lenient_events(req).filter("reason is null").collect()}
    for r in req.filter(f"route = '{ig.ROUTE_LENIENT}'").collect():
        if not route_ok(r["route"], r["body"]):
            continue
        o = json.loads(r["body"])
        got = rows[r["request_id"]]
        et = o.get("event_type", "unknown") if "event_type" in o else "unknown"
        if "event_type" in o:
            v = o["event_type"]
            et = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))
        assert got["event_type"] == et, (r["body"], got["event_type"])
        u = o.get("user_id")
        assert got["user_id"] == (u if isinstance(u, str) or u is None else json.dumps(u, separators=(",", ":")))
        v = o.get("value", 1) if "value" in o else 1.0
        want = float(v) if is_num(v) else (1.0 if "value" not in o else None)
        assert got["value"] == want, (r["body"], got["value"])
