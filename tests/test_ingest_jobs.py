"""Stored tables of the ingest jobs: two logs of one day both stay, and a repeated or stopped load changes nothing."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import request, requests_df, ts
from eventide.operators import ingest as ig
from eventide.plans import ingest as pi
from eventide.session import run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src

JOBS = {
    ig.ROUTE_EVENT: (ig.single_events, lambda good: good.select(*pi.EVENT_OUT)),
    ig.ROUTE_BATCH: (ig.event_batches, lambda good: ig.batch_items(good).select(*ig.STORED)),
}
REJECTED = src.T.StructType([f for f in src.REQUESTS.fields if f.name == "request_id"] + [src.T.StructField("reason", src.T.StringType())])


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("route", JOBS)
def test_loads_of_one_day_add_up(spark, route, monkeypatch):
    use_utc(spark)
    log = src.requests(spark, data_dir("odd")).filter((F.col("route") == route) & (F.col("received_at") < ("2026-09-15" if route == ig.ROUTE_BATCH else "2026-09-03")))
    log = log.union(requests_df(spark, [request(k, route, "{cut off", ts(2026, 9, 1, 3)) for k in (1, 2)]))  # made-up bodies
    whole, parts = run_folder(spark, "test_ingest"), run_folder(spark, "test_ingest")
    expected = _rows(pi.append(log, whole, *JOBS[route]))
    rejected = _rows(pi.stored(spark, whole, "quarantine", REJECTED))
    odd = log.filter("request_id % 2 = 1")  # both halves have requests of every day

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(st, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            pi.append(odd, parts, *JOBS[route])
    first = _rows(pi.append(odd, parts, *JOBS[route]))
    assert 0 < len(first) < len(expected)
    assert _rows(pi.append(log, parts, *JOBS[route])) == expected
    assert _rows(pi.append(log, parts, *JOBS[route])) == expected
    assert _rows(pi.stored(spark, parts, "quarantine", REJECTED)) == rejected
    counts = pi.stored(spark, parts, "stored", src.T.StructType().add("request_id", "long").add("rows_stored", "long"))
    assert counts.agg(F.sum("rows_stored")).first()[0] == len(expected)
    accepted = {r.request_id for r in pi.stored(spark, parts, "events", REJECTED).select("request_id").collect()}
    assert len(accepted) + len(rejected) == log.count() and rejected


def test_empty_log(spark):
    use_utc(spark)
    root = run_folder(spark, "test_ingest")
    for _ in range(2):
        assert pi.append(spark.createDataFrame([], src.REQUESTS), root, *JOBS[ig.ROUTE_EVENT]).collect() == []
