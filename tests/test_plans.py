"""Physical plans: filters reach the Parquet scan, scans read only needed columns,
per-key limits run before the shuffle, and batch reports stay inside the JVM."""

import pytest

from conftest import data_dir
from eventide.plans import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [name for name in dir(reports) if not name.startswith("_") and callable(getattr(reports, name))
           and getattr(reports, name).__module__ == reports.__name__]


@pytest.mark.parametrize("name", REPORTS)
def test_batch_reports_run_no_python(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.01"))
    p = plan_of(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in p, (name, marker)


def test_trailing_filter_is_pushed_and_columns_pruned(spark):
    df = reports.aggregate_by_type(spark, data_dir("sf0.01"))
    p = plan_of(df)
    assert "PushedFilters: [IsNotNull(time), GreaterThan(time," in p and "LessThanOrEqual(time," in p
    assert "properties" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert "user_agent" not in p


def test_per_endpoint_limit_runs_before_shuffle(spark):
    df = reports.latency_stats_by_endpoint(spark, data_dir("sf0.01"))
    df.collect()
    p = plan_of(df)
    assert "WindowGroupLimit" in p and "Partial" in p


def test_newest_events_do_not_dedupe_whole_table(spark):
    df = reports.recent_events(spark, data_dir("sf0.01"))
    df.collect()
    p = plan_of(df)
    assert "WindowGroupLimit" in p


def test_rule_table_is_broadcast(spark):
    df = reports.evaluate_alert_rules(spark, data_dir("sf0.01"))
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)
