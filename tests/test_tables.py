"""Table jobs in fresh folders: retention, compaction, rollup refresh, newest-n cap,
range scans and exports are idempotent and leave other partitions alone."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from helpers import AS_OF, event, events_df, ts
from eventide.operators import events as E
from eventide.plans import tables as pt
from eventide.session import run_folder
from eventide.sources import store as st
from eventide.sources import tables as src


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[os.path.relpath(p, path)] = os.path.getmtime(p)
    return out


def _daily_events(spark, days, per_day=3):
    rows, i = [], 0
    for d in days:
        for k in range(per_day):
            i += 1
            rows.append(event(i, ts(2026, 11, 1) + dt.timedelta(days=d, hours=k * 5), "click", f"u{k}",
                              value=decimal.Decimal(i)))
    return events_df(spark, rows)


def test_retention_drops_whole_old_partitions(spark, tmp_folder):
    path = f"{tmp_folder}/events"
    df = _daily_events(spark, range(0, 30))
    st.write_partitioned(df, path)
    kept_before = {k: v for k, v in _files(path).items() if k >= "date=2026-11-16"}
    report = pt.apply_retention(spark, path, "14d", AS_OF)
    # A day is dropped when it ends at or before 2026-11-17 00:00.
    assert [(d.isoformat(), kept) for d, _, kept in report if not kept][-1] == ("2026-11-16", False)
    assert all(rows == 3 for _, rows, _ in report)
    left = st.read_partitioned(spark, path)
    assert left.agg(F.min("date")).first()[0] == dt.date(2026, 11, 17)
    assert left.count() == 14 * 3
    assert {k: v for k, v in _files(path).items() if k >= "date=2026-11-17"} == \
        {k: v for k, v in kept_before.items() if k >= "date=2026-11-17"}
    again = pt.apply_retention(spark, path, "14d", AS_OF)
    assert all(kept for _, _, kept in again) and len(again) == 14


def test_compaction_keeps_contents_and_skips_warm(spark, tmp_folder):
    path = f"{tmp_folder}/events"
    df = _daily_events(spark, range(20, 30), per_day=6).repartition(6)
    st.write_partitioned(df.repartition(6), path)
    before = sorted(map(tuple, st.read_partitioned(spark, path, src.EVENTS).collect()))
    warm = {k: v for k, v in _files(path).items() if k >= "date=2026-11-24"}
    report = pt.compact_cold(spark, path, AS_OF, "7d", ["event_type", "time"], src.EVENTS)
    assert all(b == a for _, b, a, _ in report)
    assert {d.isoformat(): c for d, _, _, c in report}["2026-11-23"] is True
    assert {d.isoformat(): c for d, _, _, c in report}["2026-11-24"] is False
    after = sorted(map(tuple, st.read_partitioned(spark, path, src.EVENTS).collect()))
    assert before == after
    assert {k: v for k, v in _files(path).items() if k >= "date=2026-11-24"} == warm
    assert not [k for k in os.listdir(tmp_folder) if "staging" in k]
    pt.compact_cold(spark, path, AS_OF, "7d", ["event_type", "time"], src.EVENTS)
    assert sorted(map(tuple, st.read_partitioned(spark, path, src.EVENTS).collect())) == before


def test_hourly_refresh_picks_up_only_rows_in_range(spark, tmp_folder):
    target = f"{tmp_folder}/hourly"
    run = ts(2026, 11, 30, 12)
    base = [event(1, ts(2026, 11, 30, 2, 10)), event(2, ts(2026, 11, 29, 15, 0))]
    pt.refresh_rollup(spark, events_df(spark, base), target, "hour", run - dt.timedelta(days=1),
                      run - dt.timedelta(hours=1))
    late = [event(3, run - dt.timedelta(minutes=30)), event(4, run - dt.timedelta(hours=3)),
            event(5, run - dt.timedelta(days=2))]
    ev = events_df(spark, base + late)
    for _ in range(2):
        pt.refresh_rollup(spark, ev, target, "hour", run - dt.timedelta(days=1), run - dt.timedelta(hours=1))
        got = {(r["hour"].astimezone(dt.timezone.utc), r["event_count"]) for r in st.read_partitioned(spark, target).collect()}
        assert got == {(ts(2026, 11, 30, 2), 1), (ts(2026, 11, 29, 15), 1), (ts(2026, 11, 30, 9), 1)}
    # A bucket whose events disappear is removed by the next refresh.
    pt.refresh_rollup(spark, events_df(spark, base), target, "hour", run - dt.timedelta(days=1),
                      run - dt.timedelta(hours=1))
    got = {r["hour"].astimezone(dt.timezone.utc) for r in st.read_partitioned(spark, target).collect()}
    assert got == {ts(2026, 11, 30, 2), ts(2026, 11, 29, 15)}


def test_refresh_schedule_equals_rollup_over_union(spark, sf001, tmp_folder):
    target = f"{tmp_folder}/daily"
    ev = src.events(spark, sf001)
    pt.run_refresh_schedule(spark, ev, target, "day", ts(2026, 11, 28), ts(2026, 11, 30), merge=False)
    one_by_one = sorted(map(tuple, st.read_partitioned(spark, target).drop("date").collect()))
    target2 = f"{tmp_folder}/daily2"
    pt.run_refresh_schedule(spark, ev, target2, "day", ts(2026, 11, 28), ts(2026, 11, 30), merge=True)
    merged = sorted(map(tuple, st.read_partitioned(spark, target2).drop("date").collect()))
    assert one_by_one == merged
    want = (E.daily_rollup(ev).filter((F.col("day") >= F.lit(ts(2026, 11, 21))) & (F.col("day") < F.lit(ts(2026, 11, 29)))))
    assert merged == sorted(map(tuple, want.collect()))


def test_retain_newest_keeps_n(spark, tmp_folder):
    rows = [event(i, ts(2026, 11, 1) + dt.timedelta(seconds=i // 2)) for i in range(1, 10002)]
    rows.append(rows[-1])
    path = f"{tmp_folder}/events"
    st.write_partitioned(events_df(spark, rows), path)
    pt.retain_newest(spark, path, 10000)
    left = st.read_partitioned(spark, path, src.EVENTS)
    assert left.count() == 10000
    assert left.agg(F.min("event_id")).first()[0] == 2
    assert E.counts_by_type(events_df(spark, rows)).first()["events"] == 10001


def test_range_scan_prunes_partitions(spark, sf001, tmp_folder):
    path = f"{tmp_folder}/events"
    ev = src.events(spark, sf001)
    st.write_partitioned(ev, path)
    df = st.range_scan(spark, path, ts(2026, 11, 24), ts(2026, 11, 30, 12), schema=src.EVENTS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan and "PushedFilters" in plan
    want = ev.filter(F.col("time").between(F.lit(ts(2026, 11, 24)), F.lit(ts(2026, 11, 30, 12))))
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, want.collect()))


def test_export_round_trip_keeps_odd_text(spark, tmp_folder):
    # Made-up event types with separators, quotes and white space.
    odd = ["a,b", 'say "hi"', "tab\there", "line\nbreak", " lead", "trail ", "ünï"]
    rows = [event(i + 1, ts(2026, 11, 2, 3), t, value=None if i % 2 else 1) for i, t in enumerate(odd)]
    roll = E.daily_rollup(events_df(spark, rows))
    pt.export(roll, f"{tmp_folder}/csv", "csv")
    pt.export(roll, f"{tmp_folder}/json", "json")
    want = sorted(map(repr, roll.collect()))
    back = pt.read_csv_export(spark, f"{tmp_folder}/csv", pt.ROLLUP_DAILY)
    assert sorted(map(repr, back.collect())) == want
    js = spark.read.schema(pt.ROLLUP_DAILY).json(f"{tmp_folder}/json")
    assert sorted(map(repr, js.collect())) == want


def test_json_export_keeps_empty_text_apart_from_null(spark, tmp_folder):
    df = spark.createDataFrame([("", 1.0), (None, None)], "event_type string, avg_value double")
    pt.export(df, f"{tmp_folder}/json", "json")
    back = spark.read.schema(df.schema).json(f"{tmp_folder}/json")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_custom_sql_binds_parameters(spark, sf001):
    df = pt.custom_sql(spark, sf001, "SELECT count(*) AS n FROM tracked_events WHERE event_type = :t", {"t": "click"})
    want = src.events(spark, sf001).filter(F.col("event_type") == "click").count()
    assert df.first()["n"] == want


def test_csv_export_keeps_empty_text_apart_from_null(spark, tmp_folder):
    from eventide.plans import tables

    rows = [("", 1), (None, 2), ("a \"b\"\n,c", 3), (" ", None)]
    df = spark.createDataFrame(rows, "name string, n int")
    back = tables.read_csv_export(spark, tables.export(df, f"{tmp_folder}/csv", "csv"), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_a_failed_swap_keeps_the_old_rows(spark, monkeypatch):
    """The second of the two renames fails, as it may on a full or unreachable disk."""
    root = run_folder(spark, "test_swap")
    day = "timestamp'2026-09-01 12:00:00' as time"
    st.write_partitioned(spark.range(5).selectExpr("id", day), f"{root}/live")
    st.write_partitioned(spark.range(9).selectExpr("id", day), f"{root}/staged")
    real = st._fs(spark, root)[0]

    class Failing:
        exists, delete = real.exists, real.delete

        def rename(self, source, target):
            return "staged" not in str(source) and real.rename(source, target)

    with monkeypatch.context() as m:
        m.setattr(st, "_fs", lambda s, path, fs=st._fs: (Failing(), *fs(s, path)[1:]))
        with pytest.raises(OSError):
            st.swap_partitions(spark, f"{root}/live", f"{root}/staged", [dt.date(2026, 9, 1)])
    assert st.read_partitioned(spark, f"{root}/live").count() == 5
    st.swap_partitions(spark, f"{root}/live", f"{root}/staged", [dt.date(2026, 9, 1)])
    assert st.read_partitioned(spark, f"{root}/live").count() == 9
