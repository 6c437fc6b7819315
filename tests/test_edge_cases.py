"""Hand-built cases for window bounds, rankings, statistics rules and sessions, and
brute-force checks of the chunked per-key computations."""

import datetime as dt
import decimal
import random
from collections import defaultdict

from pyspark.sql import functions as F
from helpers import AS_OF, event, events_df, metric, random_events, ts
from eventide.functions import timeutil as tu
from eventide.operators import behavior as bh
from eventide.operators import events as E
from eventide.operators.dedupe import drop_retries


def test_trailing_is_strict_and_range_is_inclusive(spark):
    lo = AS_OF - dt.timedelta(hours=24)
    df = events_df(spark, [event(1, lo), event(2, lo + dt.timedelta(microseconds=1)), event(3, AS_OF),
                           event(4, AS_OF + dt.timedelta(seconds=1))])
    agg = E.aggregate_by_type(df, AS_OF).collect()
    assert agg[0]["total_events"] == 2
    ts_rows = E.timeseries(df, AS_OF).collect()
    assert sum(r["value"] for r in ts_rows) == 3


def test_week_buckets_start_on_monday(spark):
    df = events_df(spark, [event(1, ts(2024, 1, 3, 15))])
    row = df.select(tu.bucket("7d").alias("b")).first()
    assert row["b"].replace(tzinfo=None) == dt.datetime(2024, 1, 1)


def test_trend_slope_cases(spark):
    def slope(counts):
        rows = [("a", ts(2026, 11, 24 + i), c) for i, c in counts]
        df = spark.createDataFrame(rows, "event_type string, day timestamp, value long")
        out = E.trend_slope(df).collect()
        return (out[0]["slope"], out[0]["direction"], out[0]["days"]) if out else None

    assert slope([(0, 10), (1, 20), (2, 30)]) == (10.0, "up", 3)
    assert slope([(0, 10), (2, 20), (5, 30)]) == (10.0, "up", 3)
    assert slope([(0, 30), (1, 20), (2, 10)]) == (-10.0, "down", 3)
    assert slope([(0, 10)]) == (0.0, "flat", 1)
    assert slope([(0, 7), (1, 7), (2, 7)]) == (0.0, "flat", 3)


def _latency_events(spark, values):
    rows = [event(i + 1, AS_OF - dt.timedelta(seconds=len(values) - i), "api_call",
                  properties=f'{{"responseTime": {v}, "endpoint": "/e"}}') for i, v in enumerate(values)]
    return events_df(spark, rows)


def test_p95_index_rule(spark):
    assert E.latency_p95(_latency_events(spark, list(range(1, 101)))).first()["p95"] == 96
    assert E.latency_p95(_latency_events(spark, list(range(1, 21)))).first()["p95"] == 20
    assert E.latency_p95(_latency_events(spark, [42])).first()["p95"] == 42
    assert E.latency_p95(_latency_events(spark, [0, 0, 0])).first()["p95"] == 0
    empty = E.latency_p95(_latency_events(spark, [])).first()
    assert empty["samples"] == 0 and empty["p95"] is None


def test_only_json_numbers_are_latency_samples(spark):
    rows = [event(1, AS_OF, properties='{"responseTime": "250"}'), event(2, AS_OF, properties='not json'),
            event(3, AS_OF, properties='{"responseTime": 12.5}'), event(4, AS_OF, properties=None)]
    out = E.latency_average(events_df(spark, rows)).first()
    assert out["samples"] == 1 and out["avg_latency"] == 12


def test_latency_average_uses_last_100(spark):
    out = E.latency_average(_latency_events(spark, [1000] * 50 + [10] * 100)).first()
    assert out["samples"] == 100 and out["avg_latency"] == 10


def test_histogram_bins(spark):
    out = {r["bin"]: (r["lower"], r["count"]) for r in E.latency_histogram(_latency_events(spark, [49, 50, 100, 200, 300])).collect()}
    assert out == {"<50": (None, 1), "50-100": (50.0, 1), "100-200": (100.0, 1), "200-300": (200.0, 1), "300+": (300.0, 1)}
    empty = E.latency_histogram(_latency_events(spark, [])).collect()
    assert len(empty) == 5 and all(r["count"] == 0 for r in empty)


def test_summary_of_empty_window(spark):
    df = events_df(spark, [event(1, ts(2026, 1, 1))])
    row = E.activity_summary(df, AS_OF).first()
    assert (row["total_events"], row["total_users"], row["first_event"], row["last_event"]) == (0, 0, None, None)


def test_per_second_series_keeps_latest_sixty(spark):
    # Ages 0, 0.5, 1.5, ..., 59.5 s: 61 distinct epoch seconds inside the window.
    rows = [event(1, AS_OF)] + [event(i + 1, AS_OF - dt.timedelta(seconds=i - 0.5)) for i in range(1, 61)]
    rows.append(event(100, AS_OF - dt.timedelta(seconds=60)))  # exactly 60 s old: outside
    out = E.per_second_series(events_df(spark, rows), AS_OF).collect()
    assert len(out) == 60
    assert all(r["total"] == 61 for r in out)
    assert out[0]["second"] < out[-1]["second"]


def test_success_and_error_rates(spark):
    rows = [event(i, AS_OF, "error" if i == 1 else "click") for i in range(1, 21)]
    r = E.success_error_rate(events_df(spark, rows)).first()
    assert (r["events"], r["errors"], r["success_pct"], r["errors_per_thousand"]) == (20, 1, 95.0, 50.0)
    r = E.success_error_rate(events_df(spark, [])).first()
    assert (r["events"], r["success_pct"], r["errors_per_thousand"]) == (0, 0.0, 0.0)
    r = E.success_error_rate(events_df(spark, [event(1, AS_OF, "error\t")])).first()
    assert r["errors"] == 0


def test_copies_count_once(spark):
    rows = [event(1, AS_OF), event(1, AS_OF), event(2, AS_OF, "Click")]
    out = {r["event_type"]: r["events"] for r in E.counts_by_type(events_df(spark, rows)).collect()}
    assert out == {"click": 1, "Click": 1}


def test_top_pages_ties_by_page(spark):
    rows = [event(i, AS_OF, page=p) for i, p in enumerate(["/b", "/a", "/c", "/c", None], start=1)]
    out = [(r["rank"], r["page"], r["pageviews"]) for r in E.top_pages(events_df(spark, rows), AS_OF, k=2).collect()]
    assert out == [(1, "/c", 2), (2, "/a", 1)]


def test_retries_and_chains(spark):
    t = ts(2026, 11, 30, 10, 59, 58)  # the chain crosses an hour boundary
    rows = [event(1, t), event(2, t + dt.timedelta(seconds=4)), event(3, t + dt.timedelta(seconds=8)),
            event(4, t + dt.timedelta(seconds=20)), event(5, t + dt.timedelta(seconds=25)),
            event(6, t + dt.timedelta(seconds=30, microseconds=1)),
            event(7, t, user_id=None), event(8, t + dt.timedelta(seconds=1), user_id=None),
            event(9, t + dt.timedelta(seconds=2), user_id="other"), event(9, t + dt.timedelta(seconds=2), user_id="other"),
            event(11, t - dt.timedelta(seconds=1)), event(10, t - dt.timedelta(seconds=1))]
    kept = sorted(r["event_id"] for r in drop_retries(events_df(spark, rows)).collect())
    assert kept == [1, 4, 6, 7, 9, 10]


def _brute_sessions(rows, gap_s=1800):
    by = defaultdict(list)
    seen = set()
    for r in rows:
        if r[0] in seen or r[3] is None:
            continue
        seen.add(r[0])
        by[r[3]].append((r[1], r[0], r[5]))
    out = set()
    for u, evs in by.items():
        evs.sort()
        cur = None
        for t, _, page in evs:
            if cur is None or (t - cur[1]).total_seconds() > gap_s:
                if cur:
                    out.add((u, cur[0], cur[1], cur[2], len(cur[3])))
                cur = [t, t, 0, set()]
            cur[1] = t
            cur[2] += 1
            if page is not None:
                cur[3].add(page)
        out.add((u, cur[0], cur[1], cur[2], len(cur[3])))
    return out


def test_sessionize_matches_brute_force(spark):
    rows = random_events()
    got = {(r["user_id"], r["session_start"].astimezone(dt.timezone.utc), r["session_end"].astimezone(dt.timezone.utc),
            r["events"], r["pages"]) for r in bh.sessionize(events_df(spark, rows)).collect()}
    assert got == _brute_sessions(rows)


def test_exact_gap_stays_in_session(spark):
    t = ts(2026, 11, 30, 9, 50)
    rows = [event(1, t), event(2, t + dt.timedelta(minutes=30)), event(3, t + dt.timedelta(minutes=60, microseconds=1))]
    out = sorted((r["events"]) for r in bh.sessionize(events_df(spark, rows)).collect())
    assert out == [1, 2]


def test_page_transitions_match_brute_force(spark):
    rows = random_events(seed=11)
    seen, by = set(), defaultdict(list)
    for r in rows:
        if r[0] in seen or r[4] is None or r[5] is None:
            continue
        seen.add(r[0])
        by[r[4]].append((r[1], r[0], r[5]))
    pairs = defaultdict(lambda: [0, set()])
    for s, evs in by.items():
        evs.sort()
        for a, b in zip(evs, evs[1:]):
            pairs[(a[2], b[2])][0] += 1
            pairs[(a[2], b[2])][1].add(s)
    want = {(k[0], k[1], v[0], len(v[1])) for k, v in pairs.items()}
    got = {(r["from_page"], r["to_page"], r["transitions"], r["sessions"])
           for r in bh.page_transitions(events_df(spark, rows)).collect()}
    assert got == want


def test_active_users_match_brute_force(spark):
    rows = random_events(seed=5, span_s=40 * 86400)
    ud = defaultdict(set)
    for r in rows:
        if r[3] is not None:
            ud[r[1].date()].add(r[3])
    days = sorted({r[1].date() for r in rows})
    d, want = days[0], {}
    while d <= days[-1]:
        def users(back):
            s = set()
            for k in range(back):
                s |= ud.get(d - dt.timedelta(days=k), set())
            return len(s)
        want[d] = (len(ud.get(d, set())), users(7), users(30))
        d += dt.timedelta(days=1)
    got = {r["day"]: (r["dau"], r["wau"], r["mau"]) for r in bh.active_users(events_df(spark, rows)).collect()}
    assert got == want


def test_funnel_counts_ordered_steps(spark):
    t = ts(2026, 11, 30, 8)
    rows = [
        event(1, t, "page_view", "a"), event(2, t + dt.timedelta(hours=1), "add_to_cart", "a"),
        event(3, t + dt.timedelta(hours=2), "purchase", "a"),
        event(4, t, "page_view", "b"), event(5, t, "add_to_cart", "b"),
        event(6, t, "page_view", "c"), event(7, t + dt.timedelta(hours=1), "add_to_cart", "c"),
        event(8, t + dt.timedelta(hours=25), "purchase", "c"),
        event(9, t - dt.timedelta(hours=1), "add_to_cart", "d"), event(10, t, "page_view", "d"),
    ]
    out = [(r["step"], r["name"], r["users"]) for r in bh.funnel(events_df(spark, rows)).orderBy("step").collect()]
    assert out == [(1, "page_view", 4), (2, "add_to_cart", 2), (3, "purchase", 1)]


def _random_metrics(seed=3, n=2500):
    rnd = random.Random(seed)
    rows = []
    t = ts(2026, 11, 1)
    for _ in range(n):
        t = t + dt.timedelta(seconds=rnd.choice([1, 60, 600, 3600, 20000]))
        host = rnd.choice(["h1", "h2", "h3"])
        v = round(rnd.gauss(50, 5) if rnd.random() > 0.03 else rnd.gauss(150, 5), 3)
        rows.append(metric(t, "cpu_usage", v, f'{{"host": "{host}"}}'))
        if rnd.random() < 0.1:
            rows.append(metric(t, "cpu_usage", v + 1, f'{{"host": "{host}"}}'))
        sym = rnd.choice(["AAA", "BBB"])
        q = rnd.choice(["5", "-3", "2.5", None])
        dims = None if q is None else f'{{"qty": {q}}}'
        rows.append(metric(t, "trade_price", round(rnd.uniform(10, 20), 2), f'{{"symbol": "{sym}"}}', dims))
    return rows


def test_latency_stats_by_endpoint_match_brute_force(spark):
    rnd = random.Random(1)
    rows, samples = [], defaultdict(list)
    for i in range(1, 1500):
        ep = rnd.choice(["/a", "/b", "/c"])
        lat = rnd.randint(0, 500)
        t = AS_OF - dt.timedelta(seconds=rnd.randint(0, 5000))
        rows.append(event(i, t, "api_call", properties=f'{{"endpoint": "{ep}", "responseTime": {lat}}}'))
        samples[ep].append((t, i, lat))
    want = {}
    for ep, s in samples.items():
        last = sorted(s, reverse=True)[:100]
        vals = sorted(x[2] for x in last)
        want[ep] = (len(vals), int(sum(vals) / len(vals) // 1), float(vals[int(len(vals) * 0.95 // 1)]),
                    float(max(vals)), sum(1 for v in vals if v >= 300))
    got = {r["endpoint"]: (r["samples"], r["avg_latency"], r["p95"], r["max_latency"], r["slow"])
           for r in E.latency_stats_by_endpoint(events_df(spark, rows)).collect()}
    assert got == want


def test_filter_by_properties_case_matters(spark):
    rows = [event(1, AS_OF, properties='{"items": [1, 2], "currency": "EUR"}'),
            event(2, AS_OF, properties='{"items": 3, "currency": "EUR"}'),
            event(3, AS_OF, properties='{"items": [], "currency": "eur"}'),
            event(4, AS_OF, properties='{"currency": "EUR"}'),
            event(5, AS_OF, properties='{"items": [1], "currency": "EUR"'),
            event(6, AS_OF, properties=None)]
    got = {r["event_id"]: r["item_count"] for r in E.filter_by_properties(events_df(spark, rows)).collect()}
    assert got == {1: 2, 2: None}


def test_weekday_hour_grid_is_complete(spark):
    rows = [event(1, ts(2026, 11, 30, 23, 59)), event(2, ts(2026, 11, 29, 0, 0))]
    out = E.weekday_hour_heatmap(events_df(spark, rows)).collect()
    cells = {(r["weekday"], r["hour"]): r["events"] for r in out}
    assert len(cells) == 168 and cells[(1, 23)] == 1 and cells[(7, 0)] == 1 and sum(cells.values()) == 2


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(2)
    vals = [rnd.randint(1, 10000) for _ in range(5000)]
    rows = [event(i + 1, AS_OF, "api_call", properties=f'{{"endpoint": "/x", "responseTime": {v}}}')
            for i, v in enumerate(vals)]
    r = E.approx_latency_quantiles(events_df(spark, rows)).first()
    s = sorted(vals)
    n = len(s)
    for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        lo = sum(1 for x in s if x < v)
        hi = sum(1 for x in s if x <= v)
        assert v in vals and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_period_and_bounds_parsing():
    import pytest
    assert tu.period("90s") == dt.timedelta(seconds=90)
    assert tu.period("2w") == dt.timedelta(days=14)
    assert tu.relative_bound("now-24h", AS_OF) == AS_OF - dt.timedelta(hours=24)
    for bad in ("1month", "24", "-5m", "now+1h"):
        with pytest.raises(ValueError):
            tu.relative_bound(bad, AS_OF) if bad.startswith("now") else tu.period(bad)
    with pytest.raises(ValueError):
        tu.relative_bound("2026-11-30T00:00:00", AS_OF)


def test_drill_down_filter(spark):
    rows = [event(1, AS_OF - dt.timedelta(hours=1), "click", "a"), event(2, AS_OF, "view", "a"),
            event(3, AS_OF, "click", "b"), event(3, AS_OF, "click", "b"),
            event(4, AS_OF - dt.timedelta(days=3), "click", "a")]
    out = [r["event_id"] for r in E.filter_events(events_df(spark, rows), user_id="a", as_of=AS_OF, length="1d").collect()]
    assert out == [2, 1]
    out = [r["event_id"] for r in E.filter_events(events_df(spark, rows), event_type=["click"]).collect()]
    assert out == [3, 1, 4]


def test_named_metrics(spark):
    rows = [event(1, AS_OF, "page_view", "a"), event(2, AS_OF, "error", "b"), event(3, AS_OF, "page_view", None)]
    r = events_df(spark, rows).agg(*[E.named_metric(n) for n in ("pageviews", "unique_visitors", "error_rate")]).first()
    assert (r["pageviews"], r["unique_visitors"]) == (2, 2) and abs(r["error_rate"] - 100 / 3) < 1e-9


def test_timeseries_by_json_member(spark):
    rows = [event(1, AS_OF, properties='{"status": 200}'), event(2, AS_OF, properties='{"status": 500}'),
            event(3, AS_OF, properties=None)]
    status = F.get_json_object("properties", "$.status").alias("status")
    out = {(r["status"], r["value"]) for r in E.timeseries(events_df(spark, rows), AS_OF, "1h", by=[status]).collect()}
    assert out == {("200", 1), ("500", 1), (None, 1)}


def test_select_dimension_checks_names(spark):
    import pytest
    df = events_df(spark, [event(1, AS_OF, page=None), event(2, AS_OF, page="/a", properties='{"k": "v"}')])
    assert [r["dimension"] for r in E.select_dimension(df, "page").collect()] == ["/a"]
    out = E.select_dimension(df, F.get_json_object("properties", "$.k"), "k").collect()
    assert [r["k"] for r in out] == ["v"]
    with pytest.raises(ValueError):
        E.select_dimension(df, "page; drop table x")


def _far_out(values):
    import statistics
    return abs(values[-1] - statistics.fmean(values[:-1])) > 3 * statistics.stdev(values[:-1])
