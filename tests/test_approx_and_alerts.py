"""Approximate reports stay within their error bounds on the real tables, and the
alert history job writes episodes and updates each rule's last trigger."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from helpers import metric, metrics_df, ts
from eventide.operators import alerts as al
from eventide.operators import events as E
from eventide.plans import reports, tables
from eventide.sources import tables as src


def test_approx_users_by_hour_within_bounds(spark, sf001):
    ev = src.events(spark, sf001)
    exact = {(r["hour"], r["event_type"]): r["n"] for r in
             ev.filter(F.col("user_id").isNotNull())
               .groupBy(F.date_trunc("hour", "time").alias("hour"), "event_type")
               .agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {(r["hour"], r["event_type"]): r["approx_users"] for r in reports.approx_unique_users_by_hour(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= (2 if n < 40 else 0.05 * n) for k, n in exact.items())


def test_approx_quantiles_rank_error_on_tables(spark, sf001):
    s = E.one_per_event(E.latency_samples(src.events(spark, sf001), with_endpoint=True))
    vals = {}
    for r in s.collect():
        vals.setdefault(r["endpoint"], []).append(r["latency"])
    for r in reports.approx_latency_quantiles(spark, sf001).collect():
        v = sorted(vals[r["endpoint"]])
        n = len(v)
        assert r["samples"] == n
        for q, x in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            assert x in v and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _rules(spark):
    rows = [(1, "hot", "cpu", "greater_than", decimal.Decimal(50), 2, True, ts(2026, 1, 1), ts(2026, 1, 1)),
            (2, "cold", "cpu", "less_than_or_equal", decimal.Decimal(10), 1, True, None, ts(2026, 1, 1)),
            (3, "odd", "cpu", "above", decimal.Decimal(0), 1, True, None, ts(2026, 1, 1)),
            (4, "off", "cpu", "greater_than", decimal.Decimal(0), 1, False, None, ts(2026, 1, 1))]
    return spark.createDataFrame(rows, src.RULES)


def test_window_bounds_conditions_and_episodes(spark):
    t = ts(2026, 11, 30, 10, 0)
    samples = metrics_df(spark, [
        metric(t - dt.timedelta(minutes=2), "cpu", 100),        # exactly T - 2 min for tick 10:00: outside
        metric(t - dt.timedelta(seconds=30), "cpu", 60),        # in (09:58, 10:00] and (09:59, 10:00]
        metric(t + dt.timedelta(minutes=1), "cpu", 10),         # 10:01
        metric(t + dt.timedelta(minutes=5), "cpu", 70),         # 10:05
        metric(t + dt.timedelta(minutes=5), "cpu ", 1000),      # trailing space: other metric
    ])
    ev = al.evaluate_rules(_rules(spark), samples, t - dt.timedelta(minutes=1), t + dt.timedelta(minutes=6))
    got = {(r["rule_id"], r["tick"].astimezone(dt.timezone.utc)): (r["samples"], r["mean_value"], r["firing"])
           for r in ev.collect()}
    assert got[(1, t)] == (1, 60.0, True)
    assert got[(1, t - dt.timedelta(minutes=1))] == (1, 100.0, True)
    assert got[(1, t + dt.timedelta(minutes=1))] == (2, 35.0, False)
    assert got[(2, t + dt.timedelta(minutes=1))] == (1, 10.0, True)
    assert got[(1, t + dt.timedelta(minutes=6))] == (1, 70.0, True)
    assert not any(v[2] for k, v in got.items() if k[0] == 3)
    assert not any(k[0] == 4 for k in got)
    hist = {(r["alert_id"], r["triggered_at"].astimezone(dt.timezone.utc)): r["resolved_at"]
            for r in al.alert_history(_rules(spark), samples, t - dt.timedelta(minutes=1),
                                      t + dt.timedelta(minutes=6)).collect()}
    assert hist[(1, t - dt.timedelta(minutes=1))].astimezone(dt.timezone.utc) == t + dt.timedelta(minutes=1)
    assert hist[(1, t + dt.timedelta(minutes=5))] is None


def test_history_job_updates_last_triggered(spark, sf001, tmp_folder):
    hist = tables.build_alert_history(spark, sf001, root=tmp_folder).collect()
    latest = {}
    for r in hist:
        latest[r["alert_id"]] = max(latest.get(r["alert_id"], r["triggered_at"]), r["triggered_at"])
    before = {r["id"]: r["last_triggered"] for r in src.rules(spark, sf001).collect()}
    after = {r["id"]: r["last_triggered"] for r in spark.read.parquet(f"{tmp_folder}/alert_rules").collect()}
    assert set(after) == set(before)
    for rid, lt in after.items():
        assert lt == latest.get(rid, before[rid])
    again = tables.build_alert_history(spark, sf001, root=tmp_folder)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, hist))


def test_hourly_endpoint_latency_rank_error(spark, sf001):
    s = E.one_per_event(E.latency_samples(src.events(spark, sf001), with_endpoint=True))
    vals = {}
    for r in s.select(F.date_trunc("hour", "time").alias("h"), "endpoint", "latency").collect():
        vals.setdefault((r["h"], r["endpoint"]), []).append(r["latency"])
    out = reports.hourly_endpoint_latency(spark, sf001).collect()
    assert len(out) == len(vals)
    for r in out:
        v = sorted(vals[(r["hour"], r["endpoint"])])
        n = len(v)
        assert r["samples"] == n
        for q, x in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert x in v
            assert sum(1 for y in v if y < x) - 0.01 * n <= q * n <= sum(1 for y in v if y <= x) + 0.01 * n
