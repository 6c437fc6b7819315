"""Alert refreshes: each change is delivered once, whatever is repeated, stopped or made up for later."""

import datetime as dt

import pytest

from helpers import metric, metrics_df, ts
from eventide.operators import alerts as al
from eventide.plans import notifications as nt
from eventide.session import run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src

START = ts(2026, 9, 1)
DUE = [START + dt.timedelta(minutes=m) for m in (20, 40, 60, 80)]


@pytest.fixture(scope="module")
def inputs(spark):
    """Made-up samples that cross the limit several times, one of them at a refresh."""
    use_utc(spark)
    high = {3, 4, 18, 19, 20, 21, 40, 41, 55, 78, 79, 80}
    samples = [metric(START + dt.timedelta(minutes=m), "cpu", 9 if m in high else 1) for m in range(1, 81) if m not in (22, 42)]
    rules = [(1, "hot", "cpu", "greater_than", 5, 1, True, None, None), (2, "cold", "cpu", "less_than", 5, 1, True, None, None),
             (3, "off", "cpu", "greater_than", 5, 1, False, None, None), (4, "quiet", "disk", "less_than", 5, 1, True, None, None)]
    return spark.createDataFrame(rules, src.RULES.simpleString().replace("decimal(28,9)", "int")), metrics_df(spark, samples)


def _sent(spark, root, *cols):
    return sorted(map(repr, nt.notifications(spark, root).select(*(cols or nt.NOTIFICATIONS.names)).collect()))


def test_refreshes_deliver_each_change_once(spark, inputs, monkeypatch):
    together, single = run_folder(spark, "test_alerts"), run_folder(spark, "test_alerts")
    assert nt.refresh(*inputs, together, DUE)
    assert nt.refresh(*inputs, single, DUE[:1])
    assert not nt.refresh(*inputs, single, DUE[:1])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(st, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            nt.refresh(*inputs, single, DUE[1:2])
    for k in range(1, len(DUE)):
        assert nt.refresh(*inputs, single, DUE[:k + 1])
    assert _sent(spark, single) == _sent(spark, together)

    history = al.alert_history(*inputs, START + dt.timedelta(minutes=1), DUE[-1]).collect()
    expected = [(r.alert_id, kind, t) for r in history for kind, t in (("triggered", r.triggered_at), ("resolved", r.resolved_at)) if t]
    got = nt.notifications(spark, single).collect()
    assert sorted((r.alert_id, r.kind, r.occurred_at) for r in got) == sorted(expected) and len(expected) > 12
    for r in got:
        assert r.refreshed_at.astimezone(dt.timezone.utc) == min(t for t in DUE if t >= r.occurred_at.astimezone(dt.timezone.utc))
    assert any(r.kind == "resolved" and r.metric_value is None for r in got)


def test_second_writer_of_a_refresh_adds_nothing(spark, inputs):
    root = run_folder(spark, "test_alerts")
    nt.refresh(*inputs, root, DUE[:1])
    before = _sent(spark, root)
    nt.notifications(spark, root).write.parquet(f"{root}/_other")
    assert not st.publish(spark, f"{root}/_other", f"{root}/{st.list_names(spark, root, 'refresh-')[0]}")
    assert _sent(spark, root) == before


def test_no_rules_and_no_samples(spark, inputs):
    rules, samples = inputs
    root = run_folder(spark, "test_alerts")
    assert nt.refresh(rules.limit(0), samples, root, DUE[:1]) and nt.refresh(rules, samples.limit(0), root, DUE[1:2])
    assert _sent(spark, root) == []
