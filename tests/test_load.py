"""The nightly load: any split of the log and any rerun give the same tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventide.operators import ingest as ig
from eventide.plans import load
from eventide.plans import streams
from eventide.session import run_folder, use_utc
from eventide.sources import tables as src


def _rows(df):
    return sorted(((str(r.day), r.event_type or "", r.event_count, r.unique_users, r.unique_sessions, None if r.avg_value is None else float(f"{r.avg_value:.9g}"))
                   for r in df.collect()))


@pytest.fixture(scope="module")
def tables(spark):
    use_utc(spark)
    base = data_dir("odd")
    days = "{} < timestamp'2026-09-04'"  # few days, as each is a folder of every table
    return (src.events(spark, base).filter(days.format("time")), src.metrics(spark, base).filter(days.format("time")),
            src.rules(spark, base), src.requests(spark, base).filter(days.format("received_at")))


@pytest.fixture(scope="module")
def whole(spark, tables):
    root = run_folder(spark, "test_load")
    load.create_store(*tables[:3], root)
    load.load(tables[3], root)
    return root


def test_whole_log_adds_the_accepted_rows(spark, tables, whole):
    status = streams.stream_ingest_requests(spark, data_dir("odd")).join(tables[3], "request_id")
    added = status.filter(F.col("route").isin(ig.ROUTE_EVENT, ig.ROUTE_BATCH, ig.ROUTE_LENIENT)).agg(F.sum("rows_written")).first()[0]
    total = tables[0].select("event_id").distinct().count() + added
    assert load.stored_events(spark, whole).count() == total
    assert load.daily_rollup(spark, whole).agg(F.sum("event_count")).first()[0] == total
    metrics = status.filter(F.col("route") == ig.ROUTE_METRIC).agg(F.sum("rows_written")).first()[0]
    assert load.stored_metrics(spark, whole).count() == tables[1].count() + metrics
    events = load.stored_events(spark, whole)
    assert _rows(load.daily_rollup(spark, whole)) == _rows(load.rolled_up(events))


def test_split_and_stopped_runs_change_nothing(spark, tables, whole, monkeypatch):
    """Two logs of the same days, a stop before the end of a run, and runs without news."""
    root = run_folder(spark, "test_load")
    load.create_store(*tables[:3], root)
    before = _rows(load.daily_rollup(spark, root))
    middle = tables[3].approxQuantile("request_id", [0.5], 0)[0]
    part = tables[3].filter(F.col("request_id") <= middle)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(load, "_finish", stop)
        with pytest.raises(KeyboardInterrupt):
            load.load(part, root)
    assert _rows(load.daily_rollup(spark, root)) == before  # readers see nothing of a run that did not finish
    assert load.load(part, root) == part.count()
    assert load.load(part, root) == 0
    assert load.load(tables[3], root) == tables[3].count() - part.count()
    load.create_store(*tables[:3], root)
    assert _rows(load.daily_rollup(spark, root)) == _rows(load.daily_rollup(spark, whole))
    assert load.alert_rules(spark, root).count() == load.alert_rules(spark, whole).count()
    assert len(load.finished_runs(spark, root)) == 3


def test_two_loads_at_once_cannot_both_finish(spark, tables, whole):
    run = load.finished_runs(spark, whole)[-1][0]
    with pytest.raises(RuntimeError):
        load._finish(spark, whole, run.split("-")[0] + "-other", 1)


def test_bodies_with_repeated_keys(spark):
    """Made-up bodies: the lenient and the rule route take repeated keys, but nothing after the object."""
    rule = '{"name":"a","name":"b","metric_name":"m","condition":"greater_than","threshold":1,"window_minutes":5}'
    bodies = [(ig.ROUTE_LENIENT, '{"a":{"b":1,"b":2}}', True), (ig.ROUTE_LENIENT, '{"a":1,"a":2} junk', False), (ig.ROUTE_LENIENT, '{"a":1},{"a":2}', False),
              (ig.ROUTE_LENIENT, "", False), (ig.ROUTE_RULE, rule, True), (ig.ROUTE_RULE, rule + "x", False), (ig.ROUTE_EVENT, '{"event_type":"a","event_type":"b"}', False)]
    rows = [(k, None, route, "ip", "agent", body) for k, (route, body, _) in enumerate(bodies)]
    got = ig.validate_requests(spark.createDataFrame(rows, src.REQUESTS)).select("request_id", "status", "v").orderBy("request_id")
    assert [r.status == "accepted" for r in got.select("status").collect()] == [ok for *_, ok in bodies]
    names = ig.stored_rows(ig.validate_requests(spark.createDataFrame(rows, src.REQUESTS)).filter("status = 'accepted'"))["rules"]
    assert [r.name for r in names.collect()] == ["b"]
