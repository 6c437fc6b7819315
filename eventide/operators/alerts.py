"""Threshold alerts: minute-by-minute rule evaluation, trigger / resolve episodes,
per-rule summaries and the rule listing.

A rule fires at tick T (a whole UTC minute) when the mean of its metric over
``(T - window_minutes, T]`` compares true with its threshold.  Samples are first
summed per metric and *ceiling* minute: a sample at ``s`` lies in ``(T - w, T]``
exactly when its ceiling minute lies in ``[T - w + 1 min, T]``.  Per rule, the window
sum only changes at minutes where samples enter or leave it, so evaluation works on
those change points (segments of constant state), never on the raw samples and never
on a dense grid of every minute unless per-tick rows are asked for.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import timeutil as tu
from eventide.functions.sizing import small_side

MINUTE = 60_000_000

# Conditions understood by name; anything else never fires.
CONDITIONS = {
    "greater_than": lambda m, t: m > t,
    "less_than": lambda m, t: m < t,
    "greater_than_or_equal": lambda m, t: m >= t,
    "less_than_or_equal": lambda m, t: m <= t,
}


def minute_index(col: str | Column) -> Column:
    """Whole minutes since the epoch of a timestamp on a minute boundary."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(MINUTE)).cast("bigint")


def minute_sums(samples: DataFrame) -> DataFrame:
    """Per metric and ceiling minute (as a minute index ``m``): sum and count of values."""
    u = F.unix_micros("time")
    m = (-F.floor(-u / F.lit(MINUTE))).cast("bigint")
    return (samples.select("metric_name", m.alias("m"), "metric_value")
                   .groupBy("metric_name", "m")
                   .agg(F.sum("metric_value").alias("s"), F.count(F.lit(1)).alias("c")))


def firing_expr(mean: Column, cond: Column, threshold: Column) -> Column:
    t = threshold.cast("double")
    out = F.lit(False)
    for name, fn in reversed(list(CONDITIONS.items())):
        out = F.when(cond == name, F.coalesce(fn(mean, t), F.lit(False))).otherwise(out)
    return out


def _enabled(rules: DataFrame) -> DataFrame:
    r = rules.filter(F.col("enabled")).select(
        F.col("id").alias("rule_id"), "metric_name", "condition", "threshold",
        F.col("window_minutes").cast("bigint").alias("w"))
    return small_side(r)


def segments(rules: DataFrame, sums: DataFrame, first_tick, last_tick) -> DataFrame:
    """Per enabled rule, the ticks from ``first_tick`` to ``last_tick`` cut into
    segments ``[m0, m1)`` (minute indexes) over which the window sum and count do
    not change.

    A sample minute ``m`` enters the window of tick ``m`` and leaves it at tick
    ``m + w``; running sums over these change points give each segment's sum and
    count.  The change points per rule are at most twice the minutes with samples,
    so no dense minute grid is built.  Returns rule_id, m0, m1, samples,
    mean_value and firing."""
    t0 = minute_index(tu.ts(first_tick))
    t1 = minute_index(tu.ts(last_tick))
    r = _enabled(rules)
    d = (sums.join(r.select("metric_name", "rule_id", "w"), "metric_name")
             .filter((F.col("m") > t0 - F.col("w")) & (F.col("m") <= t1))
             .select("rule_id", "m", "w", F.col("s").cast("decimal(38,9)").alias("s"), "c"))
    zero = F.lit(0).cast("decimal(38,9)")
    marks = (d.select("rule_id", F.col("m").alias("x"), "s", "c")
              .unionByName(d.select("rule_id", (F.col("m") + F.col("w")).alias("x"), (-F.col("s")).alias("s"),
                                    (-F.col("c")).alias("c")))
              .unionByName(r.select("rule_id", t0.alias("x"), zero.alias("s"), F.lit(0).cast("bigint").alias("c")))
              .groupBy("rule_id", "x").agg(F.sum("s").alias("s"), F.sum("c").alias("c")))
    w = Window.partitionBy("rule_id").orderBy("x")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    seg = (marks.withColumn("cs", F.sum("s").over(run)).withColumn("cc", F.sum("c").over(run))
                .withColumn("m1", F.coalesce(F.lead("x").over(w), t1 + 1))
                .filter((F.col("x") <= t1) & (F.col("m1") > t0))
                .select("rule_id", F.greatest("x", t0).alias("m0"), F.least("m1", t1 + 1).alias("m1"),
                        F.col("cc").cast("bigint").alias("samples"), "cs"))
    mean = F.when(F.col("samples") > 0, F.col("cs").cast("double") / F.col("samples"))
    rr = r.select("rule_id", "condition", "threshold")
    return (seg.join(rr, "rule_id")
               .select("rule_id", "m0", "m1", "samples", mean.alias("mean_value"),
                       firing_expr(mean, F.col("condition"), F.col("threshold")).alias("firing")))


def evaluate_minutes(rules: DataFrame, sums: DataFrame, first_tick, last_tick) -> DataFrame:
    """Evaluate enabled rules at every whole minute from ``first_tick`` to ``last_tick``
    against per-minute sums (output of :func:`minute_sums`): one row per rule and
    tick with rule_id, tick, samples, mean_value (NULL without samples), firing."""
    seg = segments(rules, sums, first_tick, last_tick)
    ticks = seg.select("rule_id", F.explode(F.sequence("m0", F.col("m1") - 1)).alias("m"), "samples", "mean_value",
                       "firing")
    return ticks.select("rule_id", F.timestamp_micros(F.col("m") * F.lit(MINUTE)).alias("tick"), "samples",
                        "mean_value", "firing")


def samples_in_reach(rules: DataFrame, samples: DataFrame, first_tick, last_tick) -> DataFrame:
    """The samples that the window of an enabled rule reaches from some tick in the range; older files are not read."""
    longest = max(0, rules.filter("enabled").agg(F.max("window_minutes")).first()[0] or 0)
    first, last = (minute * 60_000_000 for minute in (int(tu.instant(first_tick).timestamp()) // 60 - longest - 1,
                                                      int(tu.instant(last_tick).timestamp()) // 60 + 1))
    return samples.filter(F.col("time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))


def evaluate_rules(rules: DataFrame, samples: DataFrame, first_tick, last_tick) -> DataFrame:
    """Evaluate enabled rules over raw samples, of which only those are read that a rule's window can reach."""
    near = samples_in_reach(rules, samples, first_tick, last_tick)
    return evaluate_minutes(rules, minute_sums(near), first_tick, last_tick)


def state_changes(seg: DataFrame, open_alerts: DataFrame) -> DataFrame:
    """Where rules begin or stop firing: alert_id, kind ('triggered' or 'resolved'), occurred_at and the mean at that tick.

    ``open_alerts`` holds the ``alert_id`` of every rule that was firing before the first segment."""
    was_open = open_alerts.select(F.col("alert_id").alias("rule_id"), F.lit(True).alias("was_open"))
    before = F.coalesce(F.lag("firing").over(Window.partitionBy("rule_id").orderBy("m0")), "was_open", F.lit(False))
    return (seg.join(was_open, "rule_id", "left").withColumn("before", before).filter("firing != before")
               .select(F.col("rule_id").alias("alert_id"), F.when(F.col("firing"), "triggered").otherwise("resolved").alias("kind"),
                       F.timestamp_micros(F.col("m0") * F.lit(MINUTE)).alias("occurred_at"), F.col("mean_value").alias("metric_value")))


def firing_runs(seg: DataFrame, last_tick) -> DataFrame:
    """Episodes from segments: maximal runs of consecutive firing ticks per rule.

    Firing segments that touch (one ends where the next starts) belong to one run;
    only firing segments are sorted."""
    t1 = minute_index(tu.ts(last_tick))
    f = seg.filter("firing")
    w = Window.partitionBy("rule_id").orderBy("m0")
    starts = F.when(F.lag("m1").over(w).isNull() | (F.lag("m1").over(w) != F.col("m0")), 1).otherwise(0)
    f = f.withColumn("run", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = f.groupBy("rule_id", "run").agg(
        F.min("m0").alias("m0"), F.max("m1").alias("m1"), F.min_by("mean_value", "m0").alias("metric_value"),
        F.sum(F.col("m1") - F.col("m0")).alias("minutes"), F.max("mean_value").alias("max_mean"))
    return runs.select(
        F.col("rule_id").alias("alert_id"),
        F.timestamp_micros(F.col("m0") * F.lit(MINUTE)).alias("triggered_at"),
        "metric_value",
        F.when(F.col("m1") <= t1, F.timestamp_micros(F.col("m1") * F.lit(MINUTE))).alias("resolved_at"),
        "minutes", "max_mean")


def alert_history(rules: DataFrame, samples: DataFrame, first_tick, last_tick) -> DataFrame:
    """Trigger / resolve episodes of every enabled rule over the ticks in range."""
    seg = segments(rules, minute_sums(samples), first_tick, last_tick)
    return firing_runs(seg, last_tick).select("alert_id", "triggered_at", "metric_value", "resolved_at")


def rules_with_last_trigger(rules: DataFrame, history: DataFrame) -> DataFrame:
    """Rule table with ``last_triggered`` set to each rule's latest episode start,
    keeping the old value for rules without an episode."""
    latest = history.groupBy("alert_id").agg(F.max("triggered_at").alias("lt"))
    return (rules.join(latest, rules["id"] == latest["alert_id"], "left")
                 .withColumn("last_triggered", F.coalesce("lt", "last_triggered"))
                 .select(*rules.columns))


def rule_summary(rules: DataFrame, samples: DataFrame, first_tick, last_tick) -> DataFrame:
    """Per enabled rule: firing minutes, episodes, latest episode start, largest firing mean."""
    runs = firing_runs(segments(rules, minute_sums(samples), first_tick, last_tick), last_tick)
    per = runs.groupBy("alert_id").agg(
        F.sum("minutes").alias("firing_minutes"), F.count(F.lit(1)).alias("episodes"),
        F.max("triggered_at").alias("last_triggered"), F.max("max_mean").alias("max_mean"))
    en = rules.filter(F.col("enabled")).select(F.col("id").alias("rule_id"), "name")
    return (en.join(per, en["rule_id"] == per["alert_id"], "left")
              .select("rule_id", "name",
                      F.coalesce("firing_minutes", F.lit(0)).cast("bigint").alias("firing_minutes"),
                      F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"),
                      "last_triggered", "max_mean"))


def list_rules(rules: DataFrame) -> DataFrame:
    """All rules, disabled ones included, newest first."""
    return rules.orderBy(F.desc("created_at"), F.desc("id"))


def last_day_ticks(as_of):
    """First and last tick of the day ending at ``as_of``."""
    end = tu.instant(as_of)
    return end - timedelta(days=1) + timedelta(minutes=1), end
