"""Streams equal their batch counterparts after several micro-batches and a restart.

The sf0.01 tables are split into ordered part files; the first four are streamed,
the last two are added and the same jobs are run again from their checkpoints."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventide.operators import alerts as al
from eventide.operators import behavior as bh
from eventide.operators import events as E
from eventide.operators import ingest as ig
from eventide.operators.dedupe import drop_retries
from eventide.plans import streams as ps
from eventide.sources import tables as src

PARTS = 6
FIRST = 4


def _split(src_base, dst_base, name, parts=range(PARTS)):
    table = pq.read_table(f"{src_base}/{name}.parquet")
    n = table.num_rows
    folder = f"{dst_base}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i in parts:
        lo, hi = n * i // PARTS, n * (i + 1) // PARTS
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def streamed(spark):
    """Run every streaming job twice (first files, then all) over split copies."""
    src_base = data_dir("sf0.01")
    base = tempfile.mkdtemp(prefix="eventide-stream-in-")
    root = tempfile.mkdtemp(prefix="eventide-stream-run-")
    names = ["tracked_events", "metric_samples", "ingest_requests"]
    for name in names:
        _split(src_base, base, name, range(FIRST))
    os.symlink(f"{src_base}/alert_rules.parquet", f"{base}/alert_rules.parquet")
    jobs = {
        "feed": lambda: ps.live_event_feed(spark, base, root=f"{root}/feed", max_files_per_trigger=2),
        "minute": lambda: ps.stream_minute_metrics(spark, base, root=f"{root}/minute", max_files_per_trigger=2),
        "counts": lambda: ps.stream_running_counts(spark, base, root=f"{root}/counts", max_files_per_trigger=2),
        "windows": lambda: ps.stream_window_aggregates(spark, base, root=f"{root}/windows", max_files_per_trigger=2),
        "metric_minute": lambda: ps.stream_metric_minute_stats(spark, base, root=f"{root}/mm", max_files_per_trigger=2),
        "approx": lambda: ps.stream_approx_active_users(spark, base, root=f"{root}/approx", max_files_per_trigger=2),
        "top": lambda: ps.stream_top_pages(spark, base, root=f"{root}/top", max_files_per_trigger=2),
        "latency": lambda: ps.stream_latency_stats(spark, base, root=f"{root}/lat", max_files_per_trigger=2),
        "sessions": lambda: ps.stream_sessionize(spark, base, root=f"{root}/sess", max_files_per_trigger=2),
        "dedupe": lambda: ps.stream_dedupe_events(spark, base, root=f"{root}/dedupe", max_files_per_trigger=2),
        "alerts": lambda: ps.stream_alert_evaluation(spark, base, root=f"{root}/alerts", max_files_per_trigger=2,
                                                     first_tick=dt.datetime(2026, 11, 25, 0, 1, tzinfo=dt.timezone.utc)),
        "ingest": lambda: ps.stream_ingest_requests(spark, base, root=f"{root}/ingest", max_files_per_trigger=2),
    }
    for fn in jobs.values():
        fn()
    for name in names:
        _split(src_base, base, name, range(FIRST, PARTS))
    out = {k: fn() for k, fn in jobs.items()}
    out["_root"] = root
    return src_base, out


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_feed_publishes_each_event_once(spark, streamed):
    base, out = streamed
    ev = E.one_per_event(src.events(spark, base)).filter(F.col("event_type").isin("error", "purchase"))
    _same(out["feed"], ev.select(*out["feed"].columns))


def test_minute_metrics_equal_batch(spark, streamed):
    base, out = streamed
    ev = E.one_per_event(src.events(spark, base))
    want = (ev.groupBy(F.date_trunc("minute", "time").alias("minute"), "event_type")
              .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("user_id").alias("unique_users")))
    _same(out["minute"], want)


def test_running_counts_equal_batch(spark, streamed):
    base, out = streamed
    per = E.counts_by_type(src.events(spark, base))
    want = per.unionByName(per.agg(F.lit(None).cast("string").alias("event_type"), F.sum("events").alias("events")))
    _same(out["counts"], want)


def test_window_aggregates_equal_batch(spark, streamed):
    base, out = streamed
    ev = E.one_per_event(src.events(spark, base))
    want = (ev.groupBy(F.window("time", "10 minutes", "5 minutes").alias("w"), "event_type")
              .agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum"),
                   F.count_distinct("user_id").alias("unique_users"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type",
                      "events", "value_sum", "unique_users"))
    _same(out["windows"], want)


def test_metric_minute_stats_equal_batch(spark, streamed):
    base, out = streamed
    ms = src.metrics(spark, base)
    want = (ms.groupBy(F.date_trunc("minute", "time").alias("minute"), "metric_name")
              .agg(F.count(F.lit(1)).alias("samples"),
                   (F.sum("metric_value").cast("double") / F.count(F.lit(1))).alias("mean_value"),
                   F.min("metric_value").alias("min_value"), F.max("metric_value").alias("max_value")))
    _same(out["metric_minute"], want)


def test_approx_users_within_error(spark, streamed):
    base, out = streamed
    exact = {r["hour"]: r["n"] for r in src.events(spark, base).filter(F.col("user_id").isNotNull())
             .groupBy(F.date_trunc("hour", "time").alias("hour")).agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r["hour"]: r["approx_users"] for r in out["approx"].collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= (2 if n < 40 else 0.05 * n)


def test_top_pages_equal_batch(spark, streamed):
    base, out = streamed
    want = E.top_dimension(src.events(spark, base), F.col("page"), "page", "2100-01-01", "36500d", 10)
    _same(out["top"], want)


def test_latency_stats_equal_batch(spark, streamed):
    base, out = streamed
    _same(out["latency"], E.latency_stats_by_endpoint(src.events(spark, base)))


def test_sessions_equal_batch(spark, streamed):
    base, out = streamed
    want = bh.sessionize(src.events(spark, base)).drop("pages")
    _same(out["sessions"], want)
    log = spark.read.parquet(f"{out['_root']}/sess/sessions/log")
    closed = log.filter("closed AND NOT deleted")
    assert closed.count() > 0
    # A session is reported closed only once, and only after its last change.
    assert closed.groupBy("user_id", "session_start").count().filter("count > 1").count() == 0


def test_stream_dedupe_equals_batch(spark, streamed):
    base, out = streamed
    want = drop_retries(src.events(spark, base)).select("event_id", "time", "event_type", "user_id")
    _same(out["dedupe"], want)


def test_stream_alerts_equal_batch(spark, streamed):
    base, out = streamed
    ev = al.evaluate_rules(src.rules(spark, base), src.metrics(spark, base),
                           dt.datetime(2026, 11, 25, 0, 1, tzinfo=dt.timezone.utc), ps.AS_OF)
    _same(out["alerts"], ev.filter("firing").select("rule_id", "tick", "samples", "mean_value"))


def test_stream_ingest_marks_retries(spark, streamed):
    base, out = streamed
    st = ig.request_status(src.requests(spark, base)).collect()
    accepted_at = {}
    want = {}
    for r in sorted(st, key=lambda r: r["request_id"]):
        if r["status"] != "accepted":
            want[r["request_id"]] = ("rejected", 0)
            continue
        key = (r["route"], r["body"], r["ip_address"])
        t = r["received_at"]
        dup = any(0 <= (t - a).total_seconds() <= 60 for a in accepted_at.get(key, []))
        if dup:
            want[r["request_id"]] = ("duplicate", 0)
        else:
            accepted_at.setdefault(key, []).append(t)
            want[r["request_id"]] = ("accepted", r["rows_written"])
    got = {r["request_id"]: (r["status"], r["rows_written"]) for r in out["ingest"].collect()}
    assert got == want
    assert any(v[0] == "duplicate" for v in want.values())
    root = f"{out['_root']}/ingest"
    routes = {r["request_id"]: r["route"] for r in st}
    written = lambda routes_of: sum(v[1] for k, v in want.items() if v[0] == "accepted" and routes[k] in routes_of)
    assert spark.read.parquet(f"{root}/events").count() == written({ig.ROUTE_EVENT, ig.ROUTE_BATCH})
    assert spark.read.parquet(f"{root}/metrics").count() == written({ig.ROUTE_METRIC})
    assert spark.read.parquet(f"{root}/lenient_events").count() == written({ig.ROUTE_LENIENT})
    assert spark.read.parquet(f"{root}/quarantine").count() == sum(1 for v in want.values() if v[0] == "rejected")
    rules = ps.registered_rules(spark, base, root)
    assert rules.count() == src.rules(spark, base).count() + written({ig.ROUTE_RULE})


def test_late_events_count(spark, tmp_folder):
    """An event of a month ago that comes after a restart is in every view, and its copy is not counted.  Made-up rows."""
    base = tempfile.mkdtemp(prefix="eventide-late-in-")
    os.makedirs(f"{base}/tracked_events.parquet")
    now = dt.datetime(2026, 11, 30, 12, tzinfo=dt.timezone.utc)
    jobs = [ps.live_event_feed, ps.stream_running_counts, ps.stream_minute_metrics, ps.stream_window_aggregates,
            ps.stream_approx_active_users, ps.stream_top_pages]
    old = (3, now - dt.timedelta(days=30))
    for part, rows in enumerate([[(1, now), (2, now)], [old, old], [old, (1, now)]]):
        table = spark.createDataFrame([(i, t, "error", f"u{i}", "/a") for i, t in rows],
                                      "event_id long, time timestamp, event_type string, user_id string, page string")
        pq.write_table(table.toArrow().cast(_micros(table.toArrow().schema)), f"{base}/tracked_events.parquet/{part}.parquet")
        feed, counts, minutes, windows, users, pages = [
            sorted(map(tuple, job(spark, base, root=f"{tmp_folder}/{job.__name__}").collect()), key=repr) for job in jobs]
    assert [r[0] for r in feed] == [1, 2, 3]
    assert {r[1] for r in counts} == {3}
    assert sorted(r[2:] for r in minutes) == [(1, 1), (2, 2)]
    assert sorted((r[3], r[5]) for r in windows) == [(1, 1), (1, 1), (2, 2), (2, 2)]
    assert sorted(r[1] for r in users) == [1, 2]
    assert pages == [(1, "/a", 3, 3)]


def test_late_events_join_sessions_and_show_retries(spark, tmp_folder):
    """Events of a month ago that come after a restart join closed sessions, and make a stored event a retry.  Made-up rows."""
    base = tempfile.mkdtemp(prefix="eventide-late-sessions-")
    os.makedirs(f"{base}/tracked_events.parquet")
    now = dt.datetime(2026, 11, 30, 12, tzinfo=dt.timezone.utc)
    old, minute = now - dt.timedelta(days=30), dt.timedelta(minutes=1)
    batches = [[(3, old), (4, old + 50 * minute), (5, now)], [(6, old + 25 * minute), (2, old - minute / 20), (5, now)]]
    for part, rows in enumerate(batches):
        table = spark.createDataFrame([(i, t, "error", "u") for i, t in rows],
                                      "event_id long, time timestamp, event_type string, user_id string").toArrow()
        pq.write_table(table.cast(_micros(table.schema)), f"{base}/tracked_events.parquet/{part}.parquet")
        sessions = ps.stream_sessionize(spark, base, root=f"{tmp_folder}/sessions").collect()
        kept = ps.stream_dedupe_events(spark, base, root=f"{tmp_folder}/dedupe").collect()
    assert sorted(r.events for r in sessions) == [1, 4]
    assert sorted(r.event_id for r in kept) == [2, 4, 5, 6]


def test_late_requests_are_stored(spark, tmp_folder):
    """Requests received long before others of earlier batches get a status, and retries are found.  Made-up requests."""
    base = tempfile.mkdtemp(prefix="eventide-late-requests-")
    os.makedirs(f"{base}/ingest_requests.parquet")
    now = dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc)
    old = now - dt.timedelta(days=30)
    second = dt.timedelta(seconds=1)
    batches = [[(1, now, "a"), (2, now - 6 * 3600 * second, "b")], [(3, old - second, "a"), (4, now + 70 * second, "a")],
               [(5, old + 50 * second, "a"), (6, old + 70 * second, "a"), (7, old, "b")]]
    for part, rows in enumerate(batches):
        table = spark.createDataFrame([(i, t, ig.ROUTE_LENIENT, f'{{"k": "{k}"}}', None, None) for i, t, k in rows],
                                      "request_id long, received_at timestamp, route string, body string, ip_address string, user_agent string").toArrow()
        pq.write_table(table.cast(_micros(table.schema)), f"{base}/ingest_requests.parquet/{part}.parquet")
        got = ps.stream_ingest_requests(spark, base, root=tmp_folder).collect()
    assert {r.request_id: r.status for r in got} == {i: "duplicate" if i == 5 else "accepted" for i in range(1, 8)}
    assert len(got) == 7 and spark.read.parquet(f"{tmp_folder}/lenient_events").count() == 6


def test_requests_of_a_date_are_stored_together(spark, tmp_folder):
    """However many tasks read a micro-batch, each date gets one small file per table.  Made-up requests."""
    base = tempfile.mkdtemp(prefix="eventide-request-dates-")
    os.makedirs(f"{base}/ingest_requests.parquet")
    start = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    bodies = [(ig.ROUTE_LENIENT, "{}"), (ig.ROUTE_EVENT, '{"event_type": "a"}'), (ig.ROUTE_EVENT, "[]"),
              (ig.ROUTE_METRIC, '{"metric_name": "m", "metric_value": 1}')]
    for part in range(4):
        rows = [(100 * part + 10 * day + i, start + dt.timedelta(days=day, hours=part), route, body, None, None)
                for day in range(3) for i, (route, body) in enumerate(bodies)]
        table = spark.createDataFrame(rows, "request_id long, received_at timestamp, route string, body string, ip_address string, user_agent string").toArrow()
        pq.write_table(table.cast(_micros(table.schema)), f"{base}/ingest_requests.parquet/{part}.parquet")
    assert ps.stream_ingest_requests(spark, base, root=tmp_folder).count() == 48
    for name in ("accepted", "events", "metrics", "lenient_events", "quarantine"):
        table = spark.read.parquet(f"{tmp_folder}/{name}")
        assert (table.count(), len(table.inputFiles())) == (36 if name == "accepted" else 12, 3), name


def _micros(schema):
    return pa.schema([pa.field(f.name, pa.timestamp("us", tz="UTC") if pa.types.is_timestamp(f.type) else f.type) for f in schema])


def test_live_minute_table_refreshes(spark, tmp_folder):
    base = tempfile.mkdtemp(prefix="eventide-live-in-")
    _split(data_dir("sf0.01"), base, "tracked_events", range(2))
    q = ps.stream_minute_metrics(spark, base, root=tmp_folder, live=True)
    try:
        q.processAllAvailable()
        assert q.lastProgress is not None and q.isActive
        assert q.lastProgress["numInputRows"] >= 0
    finally:
        q.stop()
    from eventide.streaming import core as sc
    table = sc.latest(spark, f"{tmp_folder}/minute_metrics/log", ["minute", "event_type"])
    assert table.count() > 0
