"""Erasing a user: only files that name them are rewritten, and all other rows stay."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import event, events_df, request, requests_df, ts
from eventide.plans import privacy
from eventide.session import run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src


def _files(path):
    return {os.path.join(folder, n) for folder, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


@pytest.fixture()
def stored(spark):
    """Made-up events over three days in several files a day; ``u1`` is in one file of the first day and all of the last."""
    use_utc(spark)
    path = f"{run_folder(spark, 'test_erase')}/tracked_events"
    files = [[("u1", 1), ("u2", 1), ("u1", 1)], [("u2", 1), (None, 1), ("u10", 1)], [("U1", 2), ("u2", 2)], [("u1", 3)]]
    for k, rows in enumerate(files):
        st.write_partitioned(events_df(spark, [event(10 * k + i, ts(2026, 11, day, 5), user_id=u) for i, (u, day) in enumerate(rows)]).coalesce(1), path, mode="append")
    return path


def _rows(spark, path):
    return sorted(map(repr, st.read_partitioned(spark, path, src.EVENTS).collect()))


def test_only_files_with_the_user_are_rewritten(spark, stored):
    before, files = _rows(spark, stored), _files(stored)
    report = {r.date.day: (r.removed, r.kept) for r in privacy.erase(spark, stored, "tracked_events", "u1").collect()}
    assert report == {1: (2, 4), 2: (0, 2), 3: (1, 0)}
    assert _rows(spark, stored) == [r for r in before if "user_id='u1'" not in r]
    assert len(files - _files(stored)) == 2 and len(files & _files(stored)) == 2
    again = privacy.erase(spark, stored, "tracked_events", "u1").collect()
    assert {r.date.day: (r.removed, r.kept) for r in again} == {1: (0, 4), 2: (0, 2)}


def test_many_files_are_rewritten_in_steps(spark, stored, monkeypatch):
    monkeypatch.setattr(privacy, "FILES_AT_ONCE", 1)
    before = _rows(spark, stored)
    privacy.erase(spark, stored, "tracked_events", "u2")
    assert _rows(spark, stored) == [r for r in before if "user_id='u2'" not in r]


def test_a_failed_rename_shows_the_old_files_again(spark, stored, monkeypatch):
    before = _rows(spark, stored)
    real = st._fs(spark, stored)[0]

    class Failing:
        exists, delete, listStatus = real.exists, real.delete, real.listStatus

        def rename(self, source, target):
            return "_staging_" not in str(source) and real.rename(source, target)

    with monkeypatch.context() as m:
        m.setattr(st, "_fs", lambda s, path, fs=st._fs: (Failing(), *fs(s, path)[1:]) if "_staging_" in path else fs(s, path))
        with pytest.raises(OSError):
            privacy.erase(spark, stored, "tracked_events", "u1")
    assert _rows(spark, stored) == before
    privacy.erase(spark, stored, "tracked_events", "u1")
    assert _rows(spark, stored) == [r for r in before if "user_id='u1'" not in r]


def test_hidden_files_of_a_stopped_run_are_reported(spark, stored):
    name = sorted(_files(stored))[0]
    os.rename(name, os.path.join(os.path.dirname(name), st.HIDDEN + os.path.basename(name)))
    with pytest.raises(RuntimeError, match="stopped run"):
        privacy.erase(spark, stored, "tracked_events", "nobody")


def test_request_bodies_name_the_user_as_text(spark):
    """Made-up bodies, one of them cut off; the id holds characters that patterns would treat as special."""
    use_utc(spark)
    path = f"{run_folder(spark, 'test_erase')}/ingest_requests"
    bodies = ['{"user_id":"a%_b"}', '{"x":["a%_b', '{"user_id":"aXYb"}', "", "A%_B"]
    st.write_partitioned(requests_df(spark, [request(k, "/r", b) for k, b in enumerate(bodies)]), path, "received_at")
    report = privacy.erase(spark, path, "ingest_requests", "a%_b").collect()
    assert [(r.removed, r.kept) for r in report] == [(2, 3)]
    assert {r.request_id for r in st.read_partitioned(spark, path).collect()} == {2, 3, 4}


def test_no_user_at_all(spark, stored):
    events = st.read_partitioned(spark, stored, src.EVENTS).withColumn("user_id", F.lit(None).cast("string"))
    assert privacy.most_active_user(events) is None
    assert {r.removed for r in privacy.erase(spark, stored, "tracked_events", None).collect()} == {0}
