"""Alerts and the event log: rules on metrics computed from events, and what users went through during an alert.

A windowed value changes only where an event enters or leaves the window.  So for every rule these changes are added up along
the minutes, which costs as much as there are minutes with events, however long the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import timeutil as tu
from eventide.functions.sizing import small_side
from eventide.operators.alerts import MINUTE, firing_expr, firing_runs, minute_index

PAGE_VIEWS, ERROR_RATE, USERS = "pageviews", "error_rate", ("unique_visitors", "active_users")
HOUR = 60


def _tick(time: str) -> Column:
    """The first whole minute at or after a time, as a minute index."""
    return (-F.floor(-F.unix_micros(time) / F.lit(MINUTE))).cast("bigint")


def _each_window(windows: list[tuple[str, int]]) -> Column:
    """``metric_name`` and window length ``w`` of every window in use, for each row."""
    all_ = [F.struct(F.lit(name).alias("metric_name"), F.lit(w).cast("bigint").alias("w")) for name, w in windows]
    return F.explode(F.array(*all_) if all_ else F.array().cast("array<struct<metric_name:string,w:bigint>>")).alias("window")


def _user_changes(events: DataFrame, windows: list[tuple[str, int]]) -> DataFrame:
    """Where the number of users in each window changes.

    A user with an event at minute ``m`` counts at ticks ``m`` to ``m + w - 1``.  Their intervals are merged, so a user counts once
    at any tick, and only the merged starts and ends remain."""
    minutes = events.where("user_id is not null").select("user_id", "m").distinct()
    own = Window.partitionBy("user_id").orderBy("m")
    near = minutes.select("m", F.lag("m").over(own).alias("before"), F.lead("m").over(own).alias("after"))
    each = near.select("*", _each_window(windows)).select("*", "window.*")
    starts = F.when(F.col("before").isNull() | (F.col("before") + F.col("w") < F.col("m")), F.struct(F.col("m").alias("x"), F.lit(1).alias("n")))
    ends = F.when(F.col("after").isNull() | (F.col("m") + F.col("w") < F.col("after")), F.struct((F.col("m") + F.col("w")).alias("x"), F.lit(-1).alias("n")))
    changes = each.select("metric_name", "w", F.explode(F.array_compact(F.array(starts, ends))).alias("c"))
    return changes.groupBy("metric_name", "w", F.col("c.x").alias("x")).agg(F.sum("c.n").alias("hits")).withColumn("total", F.lit(0).cast("bigint"))


def _count_changes(events: DataFrame, windows: list[tuple[str, int]]) -> DataFrame:
    """Where the counts in each window change: ``hits`` (page views or errors) and ``total`` (all events)."""
    minutes = events.groupBy("m").agg(F.count_if(F.col("event_type") == "page_view").alias("views"),
                                      F.count_if(F.col("event_type") == "error").alias("errors"), F.count(F.lit(1)).alias("total"))
    hits = F.when(F.col("metric_name") == PAGE_VIEWS, F.col("views")).otherwise(F.col("errors"))
    each = minutes.select("*", _each_window(windows)).select("*", "window.*").select("metric_name", "w", "m", hits.alias("hits"), "total")
    return (each.select("metric_name", "w", F.col("m").alias("x"), "hits", "total")
                .union(each.select("metric_name", "w", F.col("m") + F.col("w"), -F.col("hits"), -F.col("total"))))


def event_metric_history(rules: DataFrame, events: DataFrame, first_tick, last_tick) -> DataFrame:
    """Trigger / resolve episodes of the enabled rules on ``pageviews``, ``unique_visitors``, ``active_users`` and ``error_rate``.

    The value at a whole minute T covers events with T - window < time <= T.  ``events`` has one row per event.  An error rate
    without events is no value and does not fire."""
    t0, t1 = minute_index(tu.ts(first_tick)), minute_index(tu.ts(last_tick))
    known = rules.filter(F.col("enabled") & F.col("metric_name").isin(PAGE_VIEWS, ERROR_RATE, *USERS))
    known = small_side(known.select(F.col("id").alias("rule_id"), "metric_name", "condition", "threshold", F.col("window_minutes").cast("bigint").alias("w")))
    windows = [tuple(r) for r in known.select("metric_name", "w").distinct().collect()]  # rules are configuration
    narrow = events.select(_tick("time").alias("m"), "event_type", "user_id").filter(F.col("m") <= t1)
    changes = _user_changes(narrow, [w for w in windows if w[0] in USERS]).unionByName(_count_changes(narrow, [w for w in windows if w[0] not in USERS]))
    # what happened before the first tick counts from there on
    marks = (changes.select("metric_name", "w", F.greatest("x", t0).alias("x"), "hits", "total")
                    .union(known.select("metric_name", "w", t0, F.lit(0), F.lit(0)))
                    .filter(F.col("x") <= t1).groupBy("metric_name", "w", "x").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total")))
    order = Window.partitionBy("metric_name", "w").orderBy("x")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = marks.select("metric_name", "w", F.col("x").alias("m0"), F.coalesce(F.lead("x").over(order), t1 + 1).alias("m1"),
                         F.sum("hits").over(so_far).alias("hits"), F.sum("total").over(so_far).alias("total"))
    value = F.when(F.col("metric_name") != ERROR_RATE, F.col("hits").cast("double")).when(F.col("total") > 0, 100.0 * F.col("hits") / F.col("total"))
    segments = steps.join(known, ["metric_name", "w"]).select(
        "rule_id", "m0", "m1", value.alias("mean_value"), firing_expr(value, F.col("condition"), F.col("threshold")).alias("firing"))
    return firing_runs(segments, last_tick).select("alert_id", "triggered_at", "metric_value", "resolved_at")


def impact(history: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """For each alert episode, the events, errors and users with errors while it lasted, and the events and errors of the
    equally long time before.

    ``events`` has one row per event.  An episode without an end lasts until ``as_of``.  Episodes begin and end at whole minutes, so
    counts are differences of running totals by minute.  Users are counted from the minutes in which they had errors, which meet
    the episodes hour by hour."""
    spans = history.select("alert_id", "triggered_at", "resolved_at", minute_index("triggered_at").alias("begin"),
                           minute_index(F.coalesce("resolved_at", tu.ts(as_of))).alias("end"))
    narrow = events.select(minute_index("time").alias("m"), (F.col("event_type") == "error").alias("error"), "user_id")
    minutes = narrow.groupBy("m").agg(F.count(F.lit(1)).alias("n"), F.count_if("error").alias("e"))
    edges = spans.select("alert_id", "triggered_at", F.explode(F.array(
        F.struct(F.lit(0).alias("edge"), (2 * F.col("begin") - F.col("end")).alias("m")),
        F.struct(F.lit(1).alias("edge"), F.col("begin").alias("m")), F.struct(F.lit(2).alias("edge"), F.col("end").alias("m")))).alias("x"))
    none = F.lit(0).cast("bigint")
    rows = (minutes.select("m", "n", "e", F.lit(None).cast("struct<alert_id:bigint,triggered_at:timestamp,edge:int>").alias("at"))
                   .union(edges.select("x.m", none, none, F.struct("alert_id", "triggered_at", "x.edge"))))
    before = Window.orderBy("m").rangeBetween(Window.unboundedPreceding, -1)  # one row for each minute of the log, and three for an episode
    totals = rows.select("at", F.coalesce(F.sum("n").over(before), none).alias("n"), F.coalesce(F.sum("e").over(before), none).alias("e")).filter("at is not null")
    at = [F.max(F.when(F.col("at.edge") == k, F.col(c))).alias(f"{c}{k}") for c in "ne" for k in range(3)]
    counts = totals.groupBy("at.alert_id", "at.triggered_at").agg(*at)
    errors = narrow.filter("error and user_id is not null").select("user_id", "m").distinct().withColumn("hour", F.floor(F.col("m") / HOUR))
    hours = spans.filter("end > begin").withColumn("hour", F.explode(F.sequence(F.floor(F.col("begin") / HOUR), F.floor((F.col("end") - 1) / HOUR))))
    users = (errors.join(hours, "hour").filter("m >= begin and m < end").select("alert_id", "triggered_at", "user_id").distinct()
                   .groupBy("alert_id", "triggered_at").agg(F.count(F.lit(1)).alias("users")))
    keys = ["alert_id", "triggered_at"]
    return spans.join(counts, keys).join(users, keys, "left").select(
        *keys, "resolved_at", (F.col("n2") - F.col("n1")).alias("events"), (F.col("e2") - F.col("e1")).alias("errors"),
        F.coalesce("users", none).alias("affected_users"), (F.col("n1") - F.col("n0")).alias("events_before"), (F.col("e1") - F.col("e0")).alias("errors_before"))
