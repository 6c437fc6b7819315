"""Accept / reject rules of the ingest routes on made-up request bodies."""

import datetime as dt
import decimal
import json

from helpers import request, requests_df, ts
from eventide.operators import ingest as ig
from eventide.sources import tables as src

EV = ig.ROUTE_EVENT


def _single(spark, bodies):
    rows = [request(i + 1, EV, b) for i, b in enumerate(bodies)]
    return {r["request_id"]: r for r in ig.single_events(requests_df(spark, rows)).collect()}


def test_single_event_rejections(spark):
    bodies = [
        '{"user_id": "u"}',                                   # missing event_type
        '{"event_type": ""}',                                 # empty
        '{"event_type": 5}',                                  # numeric
        json.dumps({"event_type": "x" * 51}),                 # too long
        '{"event_type": "click", "extra": 1}',                # unknown key
        '{"event_type": "click", "user_id": null}',           # explicit null
        '{"event_type": "click", "properties": [1]}',         # properties not an object
        '{"event_type": "click", "value": "abc"}',            # not numeric
        '{"event_type": "click", "event_type": "view"}',      # repeated key
        '{"event_type": "click"',                             # truncated
        '',                                                   # empty body
        '["click"]',                                          # not an object
        json.dumps({"event_type": "click", "page": "/" + "p" * 255}),  # page too long
        json.dumps({"event_type": "click", "user_id": ""}),   # empty id
    ]
    out = _single(spark, bodies)
    assert all(out[i + 1]["reason"] is not None for i in range(len(bodies))), \
        [(i, out[i + 1]["reason"]) for i in range(len(bodies))]


def test_single_event_accepted_fields(spark):
    bodies = [
        '{"event_type": "click", "value": "12.5"}',
        '{"event_type": "click", "value": 0}',
        '{"event_type": "buy", "user_id": "u1", "session_id": "s1", "page": "/p", "value": 1.1234567891,'
        ' "properties": {"b": 1, "a": [1, 2]}}',
        json.dumps({"event_type": "x" * 50}),
    ]
    out = _single(spark, bodies)
    assert all(r["reason"] is None for r in out.values())
    assert out[1]["value"] == decimal.Decimal("12.5") and out[1]["properties"] == "{}"
    assert out[2]["value"] is None
    assert out[3]["value"] == decimal.Decimal("1.123456789")
    assert json.loads(out[3]["properties"]) == {"b": 1, "a": [1, 2]}
    assert out[3]["user_agent"] == "made-up-agent/1.0"


def test_empty_user_agent_stored_as_null(spark):
    rows = [request(1, EV, '{"event_type": "x"}', agent="")]
    r = ig.single_events(requests_df(spark, rows)).first()
    assert r["user_agent"] is None


def _batch_body(n, bad_at=None):
    items = [{"event_type": "click", "value": 0 if i == 0 else "0"} for i in range(n)]
    if bad_at is not None:
        items[bad_at] = {"event_type": ""}
    return json.dumps({"events": items, "other": "ignored"})


def test_batches_all_or_nothing(spark):
    bodies = [_batch_body(0), _batch_body(1000), _batch_body(1001), _batch_body(3, bad_at=1),
              '{"events": {"event_type": "x"}}', _batch_body(2)]
    rows = [request(i + 1, ig.ROUTE_BATCH, b, agent=None) for i, b in enumerate(bodies)]
    checked = ig.event_batches(requests_df(spark, rows))
    status = {r["request_id"]: r["reason"] is None for r in checked.collect()}
    assert status == {1: False, 2: True, 3: False, 4: False, 5: False, 6: True}
    items = ig.batch_items(checked).collect()
    assert len(items) == 1002
    first = [r for r in items if r["request_id"] == 6]
    assert sorted(r["item_index"] for r in first) == [0, 1]
    by_index = {r["item_index"]: r for r in first}
    assert by_index[0]["value"] is None and by_index[1]["value"] == 0
    assert all(r["user_agent"] == "" for r in first)


def test_metric_rules(spark):
    bodies = ['{"metric_name": "cpu", "metric_value": 0}', '{"metric_name": "cpu", "metric_value": null}',
              '{"metric_name": "cpu"}', '{"metric_name": "", "metric_value": 1}',
              '{"metric_name": "cpu", "metric_value": "3.25", "tags": {"host": "h"}, "dimensions": null, "x": 1}',
              '{"metric_name": "cpu", "metric_value": "abc"}']
    rows = [request(i + 1, ig.ROUTE_METRIC, b) for i, b in enumerate(bodies)]
    out = {r["request_id"]: r for r in ig.metric_requests(requests_df(spark, rows)).collect()}
    assert [out[i]["reason"] is None for i in range(1, 7)] == [True, False, False, False, True, False]
    assert out[1]["metric_value"] == 0 and out[1]["tags"] == "{}"
    assert out[5]["metric_value"] == decimal.Decimal("3.25") and json.loads(out[5]["tags"]) == {"host": "h"}
    assert out[5]["dimensions"] == "{}"


def test_lenient_defaults(spark):
    bodies = ['{}', '{"value": null}', '{"event_type": null, "value": "7"}', '{"event_type": {"a": 1}, "user_id": 5}',
              '{"event_type": "a", "event_type": "b", "value": 2}', 'not json', '[1]', '5', '']
    rows = [request(i + 1, ig.ROUTE_LENIENT, b) for i, b in enumerate(bodies)]
    out = {r["request_id"]: r for r in ig.lenient_events(requests_df(spark, rows)).collect()}
    got = [(out[i]["reason"] is None, out[i]["event_type"], out[i]["user_id"], out[i]["value"]) for i in range(1, 10)]
    assert got[:5] == [(True, "unknown", None, 1.0), (True, "unknown", None, None), (True, None, None, None),
                       (True, '{"a":1}', "5", 1.0), (True, "b", None, 2.0)]
    assert [g[0] for g in got[5:]] == [False, False, False, False]


def test_rule_registration(spark):
    bodies = ['{"name": "r", "metric_name": "cpu", "condition": "greater_than", "threshold": 5, "window_minutes": 5}',
              '{"name": "old", "metric": "cpu", "condition": "greater_than", "threshold": 5, "window": 5}',
              '{"name": "r2", "metric_name": "cpu", "condition": "lt", "threshold": "2.5", "window_minutes": "15"}',
              '{"name": "r3", "metric_name": "cpu", "condition": "lt", "threshold": 1, "window_minutes": 1.5}']
    rows = [request(i + 10, ig.ROUTE_RULE, b, received_at=ts(2026, 11, 1, 0, i)) for i, b in enumerate(bodies)]
    checked = ig.rule_requests(requests_df(spark, rows))
    existing = spark.createDataFrame([(7, "e", "cpu", "greater_than", decimal.Decimal(1), 5, False, None,
                                       ts(2026, 1, 1))], src.RULES)
    out = sorted(ig.register_rules(existing, checked).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["name"]) for r in out] == [(7, "e"), (8, "r"), (9, "r2")]
    assert out[1]["enabled"] is True and out[1]["last_triggered"] is None
    assert out[2]["window_minutes"] == 15 and out[2]["threshold"] == decimal.Decimal("2.5")


def test_request_status_counts(spark):
    rows = [request(1, EV, '{"event_type": "a"}'), request(2, EV, '{}'),
            request(3, ig.ROUTE_BATCH, _batch_body(3)), request(4, "/api/unknown", '{}'),
            request(5, ig.ROUTE_LENIENT, '{}'), request(6, ig.ROUTE_METRIC, '{"metric_name": "m", "metric_value": 1}')]
    st = {r["request_id"]: (r["status"], r["rows_written"]) for r in ig.request_status(requests_df(spark, rows)).collect()}
    assert st == {1: ("accepted", 1), 2: ("rejected", 0), 3: ("accepted", 3), 4: ("rejected", 0),
                  5: ("accepted", 1), 6: ("accepted", 1)}
    rep = ig.reject_report(ig.request_status(requests_df(spark, rows))).collect()
    assert sum(r["requests"] for r in rep) == 6
    assert all(r["accepted"] + r["rejected"] == r["requests"] for r in rep)


def test_route_outcome_agrees_with_route_jobs(spark, sf001):
    req = src.requests(spark, sf001)
    status = {r["request_id"]: r["status"] for r in ig.request_status(req).collect()}
    per_route = {}
    for fn in (ig.single_events, ig.event_batches, ig.metric_requests, ig.lenient_events, ig.rule_requests):
        for r in fn(req).select("request_id", "reason").collect():
            per_route[r["request_id"]] = "accepted" if r["reason"] is None else "rejected"
    for rid, s in status.items():
        assert per_route.get(rid, "rejected") == s


def test_numbers_out_of_range_are_rejected_alone(spark):
    got = _single(spark, ['{"event_type": "click", "value": 1e30}', '{"event_type": "click", "value": 5e19}',
                          '{"event_type": "click", "value": "1e400"}', '{"event_type": "click", "value": 12.5}'])
    assert [got[i]["reason"] for i in (1, 2, 3)] == ["value does not fit decimal(28,9)"] * 3
    assert got[4]["reason"] is None and got[4]["value"] == decimal.Decimal("12.5")
