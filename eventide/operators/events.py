"""Reports over the event log: windows, buckets, rollups, rankings and live counters.

Conventions shared by every operator here:

* The input is the stored event log, where a re-delivered event is an exact copy
  with the same ``event_id``.  Operators first narrow the columns they need, then
  apply their time filter (copies share ``time``, so filtering first is exact), and
  only then keep one row per ``event_id``.  That dedupe shuffle therefore moves a
  few narrow columns of the filtered rows, never whole wide rows.
* Means of decimals are ``sum / count`` in double, distinct counts ignore NULL, and
  empty buckets are absent unless stated.
* Ties in rankings are broken by the key, ascending.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import jsonpath as J
from eventide.functions import timeutil as tu


def one_per_event(df: DataFrame) -> DataFrame:
    """Keep one row per ``event_id``.

    Re-delivered copies are identical rows, so a plain ``distinct`` over the selected
    columns keeps exactly one row per event.  Unlike ``dropDuplicates`` on the id
    (whose ``first()`` of string columns forces a sort-based aggregate) it runs as a
    hash aggregate with map-side partial de-duplication."""
    return df.distinct()


def _narrow(ev: DataFrame, cols: Iterable[str], cond: Column | None = None) -> DataFrame:
    keep = ["event_id", "time"] + [c for c in cols if c not in ("event_id", "time")]
    df = ev.select(*keep)
    if cond is not None:
        df = df.filter(cond)
    return one_per_event(df)


def mean_value(col: str = "value") -> Column:
    """Mean of the non-NULL decimals as double: exact decimal sum over the count."""
    return (F.sum(col).cast("double") / F.count(col)).alias(f"avg_{col}")


# ---------------------------------------------------------------- trailing windows


def realtime_metrics(ev: DataFrame, as_of, length="5m") -> DataFrame:
    """Per minute and event type over the trailing window: events and distinct users,
    newest minute first.  The oldest minute is usually partial."""
    df = _narrow(ev, ["event_type", "user_id"], tu.trailing("time", length, as_of))
    return (df.groupBy(F.date_trunc("minute", "time").alias("minute"), "event_type")
              .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("user_id").alias("unique_users"))
              .orderBy(F.desc("minute"), F.asc("event_type")))


def timeseries(ev: DataFrame, as_of, interval="1h", start="now-24h", end="now",
               by: Sequence[str | Column] = ()) -> DataFrame:
    """Event counts per ``interval`` bucket in the closed range ``[start, end]``.

    ``start`` and ``end`` are ``now`` or ``now-<n><unit>`` relative to ``as_of``, or
    instants.  ``by`` splits each bucket by further dimensions (NULL is a group)."""
    lo = tu.relative_bound(start, as_of) if isinstance(start, str) and start.startswith("now") else tu.instant(start)
    hi = tu.relative_bound(end, as_of) if isinstance(end, str) and end.startswith("now") else tu.instant(end)
    df = (ev.select("event_id", "time", *[F.col(b) if isinstance(b, str) else b for b in by])
            .filter(tu.closed_range("time", lo, hi)))
    names = df.columns[2:]
    df = one_per_event(df)
    out = df.groupBy(tu.bucket(interval).alias("bucket"), *names).agg(F.count(F.lit(1)).alias("value"))
    return out.orderBy("bucket", *names)


def aggregate_by_type(ev: DataFrame, as_of, length="24h") -> DataFrame:
    """Per event type over the trailing window: events, distinct users and sessions, mean value."""
    df = _narrow(ev, ["event_type", "user_id", "session_id", "value"], tu.trailing("time", length, as_of))
    return (df.groupBy("event_type")
              .agg(F.count(F.lit(1)).alias("total_events"),
                   F.count_distinct("user_id").alias("unique_users"),
                   F.count_distinct("session_id").alias("unique_sessions"),
                   mean_value("value"))
              .orderBy(F.desc("total_events"), F.asc("event_type")))


def activity_summary(ev: DataFrame, as_of, length="24h") -> DataFrame:
    """One row over the trailing window; zeros and NULL times when it is empty."""
    df = _narrow(ev, ["event_type", "user_id", "session_id"], tu.trailing("time", length, as_of))
    return df.agg(F.count(F.lit(1)).alias("total_events"),
                  F.count_distinct("user_id").alias("total_users"),
                  F.count_distinct("session_id").alias("total_sessions"),
                  F.count_distinct("event_type").alias("event_types"),
                  F.min("time").alias("first_event"),
                  F.max("time").alias("last_event"))


def daily_counts(ev: DataFrame, as_of, length="7d", keys: Sequence[str] = ()) -> DataFrame:
    """Events per UTC day (and keys) over the trailing window; first and last days may be partial."""
    df = _narrow(ev, list(keys), tu.trailing("time", length, as_of))
    return df.groupBy(*keys, tu.day_start().alias("day")).agg(F.count(F.lit(1)).alias("value"))


def daily_trend(ev: DataFrame, as_of, length="7d") -> DataFrame:
    return daily_counts(ev, as_of, length).orderBy("day")


def trend_slope(daily: DataFrame, keys: Sequence[str] = ("event_type",)) -> DataFrame:
    """Least-squares slope of daily counts against their position 0..n-1 per key.

    Missing days are skipped, not zero.  Sums are exact integers, so the direction
    label follows the exact sign of the slope; fewer than two days give slope 0.
    The window sorts at most one row per day and key."""
    w = Window.partitionBy(*keys).orderBy("day")
    pts = daily.withColumn("x", F.row_number().over(w) - 1)
    s = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("value").alias("sy"),
        F.sum(F.col("x") * F.col("value")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    num = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    return s.select(
        *keys,
        F.col("n").cast("int").alias("days"),
        F.when(F.col("n") < 2, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double")).alias("slope"),
        F.when((F.col("n") >= 2) & (num > 0), "up").when((F.col("n") >= 2) & (num < 0), "down")
         .otherwise("flat").alias("direction"))


def trend_forecast(ev: DataFrame, as_of, train_days: int = 28, horizon: int = 7,
                   key: str = "event_type") -> DataFrame:
    """Per key, fit ``count = a + b x`` by least squares over the ``train_days`` whole
    UTC days before ``as_of`` (days without events count 0 once the key has any) and
    predict the next ``horizon`` days."""
    end = tu.instant(as_of)
    first = (end - timedelta(days=train_days)).date()
    start_ts = tu.instant(datetime(first.year, first.month, first.day))
    df = _narrow(ev, [key], (F.col("time") >= F.lit(start_ts)) & (F.col("time") < F.lit(end)))
    daily = (df.groupBy(key, F.datediff(F.to_date("time"), F.lit(first)).alias("x"))
               .agg(F.count(F.lit(1)).alias("y")))
    # Zero days add nothing to sum(y) or sum(xy); n, sum(x) and sum(x^2) are those of 0..N-1.
    n = train_days
    sx = n * (n - 1) // 2
    sxx = (n - 1) * n * (2 * n - 1) // 6
    s = daily.groupBy(key).agg(F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    b = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")).cast("double") / float(n * sxx - sx * sx)
    a = (F.col("sy").cast("double") - b * sx) / n
    fit = s.select(key, a.alias("a"), b.alias("b"))
    days = F.sequence(F.lit(train_days), F.lit(train_days + horizon - 1))
    out = fit.select(key, "a", "b", F.explode(days).alias("x"))
    return out.select(key, F.date_add(F.lit(first), F.col("x")).alias("day"),
                      (F.col("a") + F.col("b") * F.col("x")).alias("predicted"))


def select_dimension(df: DataFrame, dimension: str | Column, name: str = "dimension") -> DataFrame:
    """Add a caller-chosen dimension as column ``name`` and drop rows where it is NULL.

    ``dimension`` is a column name (checked against the schema, never pasted into
    SQL) or any Column, such as a JSON member read with ``get_json_object``."""
    if isinstance(dimension, str):
        if dimension not in df.columns:
            raise ValueError(f"unknown dimension {dimension!r}; columns are {df.columns}")
        dimension = F.col(dimension)
    return df.withColumn(name, dimension).filter(F.col(name).isNotNull())


def top_dimension(ev: DataFrame, dim: Column, name: str, as_of, length="24h", k: int = 10,
                  count_name: str = "pageviews", extra: Sequence[str] = ("user_id",)) -> DataFrame:
    """Top ``k`` non-NULL values of ``dim`` over the trailing window by event count,
    with distinct users; ties by value ascending; ``rank`` 1..k."""
    df = select_dimension(ev.select("event_id", "time", dim.alias(name), *extra), name, name)
    df = one_per_event(df.filter(tu.trailing("time", length, as_of)))
    agg = df.groupBy(name).agg(F.count(F.lit(1)).alias(count_name), F.count_distinct("user_id").alias("unique_users"))
    top = agg.orderBy(F.desc(count_name), F.asc(name)).limit(k)
    # The ranking window sees at most k rows.
    w = Window.orderBy(F.desc(count_name), F.asc(name))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), name, count_name, "unique_users")


def top_pages(ev: DataFrame, as_of, length="24h", k: int = 10) -> DataFrame:
    return top_dimension(ev, F.col("page"), "page", as_of, length, k, "pageviews")


def endpoint(props: str | Column = "properties") -> Column:
    """The string member ``endpoint`` of the properties JSON, NULL otherwise."""
    return J.string(J.parse(props), "$.endpoint")


def top_property_values(ev: DataFrame, as_of, length="7d", k: int = 10,
                        dim: Column | None = None) -> DataFrame:
    d = endpoint() if dim is None else dim
    return top_dimension(ev, d, "value", as_of, length, k, "events")


def named_metric_series(ev: DataFrame, as_of, interval="1h", start="now-24h", end="now") -> DataFrame:
    """Hourly page views, unique visitors and error percentage over a closed range."""
    lo, hi = tu.relative_bound(start, as_of), tu.relative_bound(end, as_of)
    df = _narrow(ev, ["event_type", "user_id"], tu.closed_range("time", lo, hi))
    return (df.groupBy(tu.bucket(interval).alias("bucket"))
              .agg(F.count_if(F.col("event_type") == "page_view").alias("pageviews"),
                   F.count_distinct("user_id").alias("unique_visitors"),
                   (F.count_if(F.col("event_type") == "error") / F.count(F.lit(1)) * 100).alias("error_rate"))
              .orderBy("bucket"))


NAMED_METRICS = {
    "pageviews": lambda: F.count_if(F.col("event_type") == "page_view"),
    "unique_visitors": lambda: F.count_distinct("user_id"),
    "active_users": lambda: F.count_distinct("user_id"),
    "events": lambda: F.count(F.lit(1)),
    "error_rate": lambda: F.try_divide(F.count_if(F.col("event_type") == "error"), F.count(F.lit(1))) * 100,
}


def named_metric(name: str) -> Column:
    """Aggregate column for a named metric: pageviews, unique_visitors, active_users,
    events or error_rate (a percentage)."""
    return NAMED_METRICS[name]().alias(name)


def _by_metric(df: DataFrame, metrics: Sequence[str], **keys: Column) -> DataFrame:
    """One row for each group and metric: the ``keys``, ``metric`` and ``value``.  A rate without events is NULL."""
    groups = df.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(*[named_metric(m) for m in metrics])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return groups.select(*keys, each.alias("m")).select(*keys, "m.*")


def named_metric_reports(ev: DataFrame, as_of, metrics: Sequence[str] = ("pageviews", "unique_visitors", "error_rate"), k: int = 10) -> DataFrame:
    """Four reports on each of the named ``metrics``: the ``k`` pages with the highest value in a week (``top``), values by hour and
    page over a day (``timeseries``), by day over a week (``trend``), and one value for the last five minutes (``realtime``)."""
    cols = ["event_type", "user_id", "page"]
    week = _narrow(ev, cols, tu.trailing("time", "7d", as_of))
    day = _narrow(ev, cols, tu.closed_range("time", tu.relative_bound("now-24h", as_of), tu.relative_bound("now", as_of)))
    now = _narrow(ev, cols, tu.trailing("time", "5m", as_of))
    best = Window.partitionBy("metric").orderBy(F.desc("value"), "page")
    top = _by_metric(week.filter("page is not null"), metrics, page=F.col("page")).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    parts = {"top": top, "timeseries": _by_metric(day, metrics, bucket=F.date_trunc("hour", "time"), page=F.col("page")),
             "trend": _by_metric(week, metrics, bucket=F.date_trunc("day", "time")), "realtime": _by_metric(now, metrics)}
    kinds = {"bucket": "timestamp", "page": "string", "rank": "int"}
    rows = [df.select(F.lit(name).alias("report"), "metric", *[F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()], "value")
            for name, df in parts.items()]
    return reduce(DataFrame.union, rows)


# ---------------------------------------------------------------- whole-log rollups


def counts_by_type(ev: DataFrame) -> DataFrame:
    """Lifetime events per event type (exact text)."""
    df = _narrow(ev, ["event_type"])
    return df.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def rollup(ev: DataFrame, grain: str, with_min_max: bool) -> DataFrame:
    """Per ``grain`` ('hour' or 'day') bucket and event type: events, distinct users
    and sessions, mean value, optionally min and max value."""
    df = _narrow(ev, ["event_type", "user_id", "session_id", "value"])
    aggs = [F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("session_id").alias("unique_sessions"),
            mean_value("value")]
    if with_min_max:
        aggs += [F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    return df.groupBy(F.date_trunc(grain, "time").alias(grain), "event_type").agg(*aggs)


def hourly_rollup(ev: DataFrame) -> DataFrame:
    return rollup(ev, "hour", True)


def daily_rollup(ev: DataFrame) -> DataFrame:
    return rollup(ev, "day", False)


def weekday_hour_heatmap(ev: DataFrame) -> DataFrame:
    """Events on the ISO weekday (1 = Monday) by UTC hour grid; all 168 cells, 0 when empty."""
    df = _narrow(ev, [])
    counts = (df.groupBy((F.weekday("time") + 1).alias("weekday"), F.hour("time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("events")))
    spark = ev.sparkSession
    grid = spark.range(168).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                   (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(F.broadcast(counts), ["weekday", "hour"], "left")
                .select("weekday", "hour", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def error_rate_by_page(ev: DataFrame) -> DataFrame:
    df = _narrow(ev, ["page", "event_type"], F.col("page").isNotNull())
    return (df.groupBy(F.to_date("time").alias("day"), "page")
              .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "error").alias("errors"))
              .withColumn("error_pct", F.col("errors") / F.col("events") * 100))


def user_activity_profile(ev: DataFrame) -> DataFrame:
    df = _narrow(ev, ["user_id", "session_id", "event_type", "value"], F.col("user_id").isNotNull())
    is_purchase = F.col("event_type") == "purchase"
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.count_distinct(F.to_date("time")).alias("active_days"),
        F.count_if(is_purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("value"))),
                   F.lit(0).cast("decimal(38,9)")).cast("decimal(38,9)").alias("revenue"))


def session_summary_by_day(ev: DataFrame) -> DataFrame:
    """Per UTC day of a session's first event: sessions, mean events per session,
    one-event sessions (bounces) and mean duration in seconds."""
    df = _narrow(ev, ["session_id"], F.col("session_id").isNotNull())
    s = df.groupBy("session_id").agg(F.min("time").alias("t0"), F.max("time").alias("t1"),
                                     F.count(F.lit(1)).alias("n"))
    dur_us = F.unix_micros("t1") - F.unix_micros("t0")
    n = F.count(F.lit(1))
    # Integer sums divided once, so the means do not depend on summation order.
    return (s.groupBy(F.to_date("t0").alias("day"))
             .agg(n.alias("sessions"), (F.sum("n").cast("double") / n).alias("avg_events"),
                  F.count_if(F.col("n") == 1).alias("bounces"),
                  (F.sum(dur_us).cast("double") / n / 1e6).alias("avg_duration_s")))


# ---------------------------------------------------------------- live counters


def live_counters(ev: DataFrame, as_of) -> DataFrame:
    df = _narrow(ev, [])
    last5 = F.count_if(tu.aged_under("time", 300, as_of))
    return df.agg(F.count(F.lit(1)).alias("total_events"), last5.alias("last_5min"),
                  (last5 / 300.0).alias("events_per_second"),
                  F.count_if(tu.aged_under("time", 60, as_of)).alias("active_now"))


def throughput(ev: DataFrame, as_of, seconds: int = 60) -> DataFrame:
    df = _narrow(ev, [], tu.aged_under("time", seconds, as_of))
    n = F.count(F.lit(1))
    return df.agg(n.alias("requests_per_minute"), (n / float(seconds)).alias("events_per_second"))


def per_second_series(ev: DataFrame, as_of, seconds: int = 60, keep: int = 60) -> DataFrame:
    """Events per epoch second in the last ``seconds``; the latest ``keep`` non-empty
    seconds ascending, each with ``total`` over the whole window.  The per-second
    rows number at most ``seconds + 1``, so the windows below stay tiny."""
    df = _narrow(ev, [], tu.aged_under("time", seconds, as_of))
    per = df.groupBy(F.date_trunc("second", "time").alias("second")).agg(F.count(F.lit(1)).alias("count"))
    all_rows = Window.partitionBy(F.lit(0))
    newest = Window.partitionBy(F.lit(0)).orderBy(F.desc("second"))
    out = (per.withColumn("total", F.sum("count").over(all_rows))
              .withColumn("r", F.row_number().over(newest))
              .filter(F.col("r") <= keep))
    return out.select("second", "count", "total").orderBy("second")


def success_error_rate(ev: DataFrame) -> DataFrame:
    df = _narrow(ev, ["event_type"])
    n = F.count(F.lit(1))
    e = F.count_if(F.col("event_type") == "error")
    return df.agg(n.alias("events"), e.alias("errors"),
                  F.coalesce(F.try_divide((n - e).cast("double"), n) * 100, F.lit(0.0)).alias("success_pct"),
                  F.coalesce(F.try_divide(e.cast("double"), n) * 1000, F.lit(0.0)).alias("errors_per_thousand"))


# ---------------------------------------------------------------- latency samples


def latency_samples(ev: DataFrame, with_endpoint: bool = False) -> DataFrame:
    """Rows of events carrying a numeric ``responseTime`` in their properties (and a
    string ``endpoint`` when asked): event_id, time, [endpoint,] latency.  Copies of
    an event are still present; callers keep one row per event."""
    v = J.parse("properties")
    cols = [F.col("event_id"), F.col("time")]
    if with_endpoint:
        cols.append(J.string(v, "$.endpoint").alias("endpoint"))
    cols.append(J.number(v, "$.responseTime").alias("latency"))
    df = ev.select(*cols).filter(F.col("latency").isNotNull())
    if with_endpoint:
        df = df.filter(F.col("endpoint").isNotNull())
    return df


def newest_distinct(df: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """The ``n`` newest events (latest time, ties by larger event_id), per ``keys``
    when given, one row per event, from input that may hold copies of an event.

    ``dense_rank() <= n`` gives copies the same rank, so exactly the ``n`` newest
    distinct events survive; Spark applies that limit inside every map task before
    the shuffle, so at most ``n`` events per key and task are moved, and only those
    few rows are de-duplicated."""
    w = Window.partitionBy(*keys).orderBy(F.desc("time"), F.desc("event_id"))
    return (df.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") <= n).drop("_rank")
              .distinct())


def last_samples(samples: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest samples (latest time, ties by larger event_id)."""
    return newest_distinct(samples, n)


def p95_index(size: Column) -> Column:
    """0-based index of the 95th percentile by the dashboard rule: floor(0.95 * size)."""
    return F.floor(size.cast("double") * 0.95).cast("int")


def latency_stats(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean (floored), 95th percentile by index rule, maximum and slow (>= 300) count.

    ``collect_list`` here gathers at most the last-n window of each key."""
    sorted_ = F.array_sort(F.collect_list("latency"))
    return samples.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.floor(F.avg("latency")).cast("bigint").alias("avg_latency"),
        F.get(sorted_, p95_index(F.count(F.lit(1)))).alias("p95"),
        F.max("latency").alias("max_latency"),
        F.count_if(F.col("latency") >= 300).alias("slow"))


def latency_average(ev: DataFrame, n: int = 100) -> DataFrame:
    s = last_samples(latency_samples(ev), n)
    return s.agg(F.count(F.lit(1)).alias("samples"), F.floor(F.avg("latency")).cast("bigint").alias("avg_latency"))


def latency_p95(ev: DataFrame, n: int = 100) -> DataFrame:
    s = last_samples(latency_samples(ev), n)
    cnt = F.count(F.lit(1))
    return s.agg(cnt.alias("samples"), F.get(F.array_sort(F.collect_list("latency")), p95_index(cnt)).alias("p95"))


# Histogram bins: label and lower edge; the last bin is open-ended.
LATENCY_BINS = [("<50", None), ("50-100", 50.0), ("100-200", 100.0), ("200-300", 200.0), ("300+", 300.0)]


def latency_histogram(ev: DataFrame, n: int = 100, bins=LATENCY_BINS) -> DataFrame:
    """Counts of the last ``n`` samples in fixed bins; every bin is reported, 0 when empty."""
    s = last_samples(latency_samples(ev), n)
    lat = F.col("latency")
    counts = []
    for i, (label, lo) in enumerate(bins):
        hi = bins[i + 1][1] if i + 1 < len(bins) else None
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lat >= lo)
        if hi is not None:
            cond = cond & (lat < hi)
        counts.append(F.count_if(cond).alias(f"c{i}"))
    row = s.agg(*counts)
    stack = ", ".join(
        f"'{label}', cast({'NULL' if lo is None else lo} as double), c{i}" for i, (label, lo) in enumerate(bins))
    return row.selectExpr(f"stack({len(bins)}, {stack}) as (bin, lower, count)")


def latency_stats_by_endpoint(ev: DataFrame, n: int = 100) -> DataFrame:
    """Per endpoint, statistics of its ``n`` latest samples.

    The per-endpoint limit is applied inside every map task before the shuffle, so a
    hot endpoint ships at most ``n`` events per task."""
    last = newest_distinct(latency_samples(ev, with_endpoint=True), n, ["endpoint"])
    return latency_stats(last, ["endpoint"])


def approx_latency_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 latency per endpoint over the whole log.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot endpoint costs
    one sketch per task, not its raw samples."""
    s = one_per_event(latency_samples(ev, with_endpoint=True))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy("endpoint").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
             .select("endpoint", "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                     F.col("q")[2].alias("p99")))


def hourly_endpoint_latency(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour and API endpoint: samples and approximate p50, p95 and p99
    response time, for latency dashboards over the whole log."""
    s = one_per_event(latency_samples(ev, with_endpoint=True))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (s.groupBy(F.date_trunc("hour", "time").alias("hour"), "endpoint")
             .agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
             .select("hour", "endpoint", "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                     F.col("q")[2].alias("p99")))


def approx_unique_users_by_hour(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC hour and event type.

    Copies of an event add nothing to a distinct count, so no dedupe shuffle is needed."""
    df = ev.select("time", "event_type", "user_id").filter(F.col("user_id").isNotNull())
    return (df.groupBy(F.date_trunc("hour", "time").alias("hour"), "event_type")
              .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


# ---------------------------------------------------------------- recent rows


def recent_events(ev: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest events (ties by larger id), oldest first, with the lifetime total."""
    cols = ["event_id", "time", "event_type", "user_id", "value"]
    top = newest_distinct(ev.select(*cols), n)
    total = ev.agg(F.count_distinct("event_id")).scalar()
    w = Window.orderBy("time", "event_id")  # at most n rows
    return (top.select(F.row_number().over(w).cast("int").alias("position"), *cols, total.alias("total"))
               .orderBy("position"))


def newest_events(ev: DataFrame, n: int = 10000) -> DataFrame:
    """The ``n`` newest events, one row per event, all columns."""
    return newest_distinct(ev, n)


def positions_newest_first(df: DataFrame, chunk: str = "1h") -> DataFrame:
    """Add ``position`` 1..n in (time desc, event_id desc) order without one global sort.

    Rows are numbered inside each ``chunk`` of time, and each chunk is offset by the
    rows of newer chunks.  The offset table has one row per chunk of the input's time
    span, so it is small and broadcast; no single task sees all the rows."""
    c = tu.bucket(chunk).alias("chunk")
    df = df.withColumn("chunk", c)
    per = df.groupBy("chunk").agg(F.count(F.lit(1)).alias("n"))
    offs = per.select("chunk", (F.sum("n").over(Window.orderBy(F.desc("chunk"))) - F.col("n")).alias("offset"))
    w = Window.partitionBy("chunk").orderBy(F.desc("time"), F.desc("event_id"))
    return (df.withColumn("r", F.row_number().over(w))
              .join(F.broadcast(offs), "chunk")
              .withColumn("position", (F.col("offset") + F.col("r")).cast("bigint"))
              .drop("chunk", "r", "offset"))


def entity_timeline(ev: DataFrame, as_of, length="7d", entity: str = "user_id") -> DataFrame:
    """All events in the trailing window of the most active entity (ties by smaller
    value), newest first, with positions."""
    cols = ["event_id", "time", "event_type", "user_id", "session_id", "page", "value"]
    df = _narrow(ev, cols, tu.trailing("time", length, as_of))
    top = (df.filter(F.col(entity).isNotNull()).groupBy(entity).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), F.asc(entity)).limit(1).select(entity))
    mine = df.join(F.broadcast(top), entity, "left_semi")
    out = positions_newest_first(mine)
    return out.select("position", "event_id", "time", "event_type", "session_id", "page", "value").orderBy("position")


def filter_events(ev: DataFrame, event_type=None, user_id=None, session_id=None, page=None,
                  as_of=None, length=None) -> DataFrame:
    """Drill-down filter on any of the indexed dimensions, newest first."""
    cond = F.lit(True)
    for name, val in (("event_type", event_type), ("user_id", user_id), ("session_id", session_id), ("page", page)):
        if val is None:
            continue
        vals = [val] if isinstance(val, str) else list(val)
        cond = cond & F.col(name).isin(vals)
    if as_of is not None and length is not None:
        cond = cond & tu.trailing("time", length, as_of)
    return one_per_event(ev.filter(cond)).orderBy(F.desc("time"), F.desc("event_id"))


def filter_by_properties(ev: DataFrame, has_keys: Sequence[str] = ("items",),
                         equals: dict | None = None) -> DataFrame:
    """Events whose properties object has every key of ``has_keys`` and whose string
    members equal ``equals`` exactly; ``item_count`` is the length of ``items`` when an array."""
    equals = {"currency": "EUR"} if equals is None else equals
    v = J.parse("properties")
    cond = J.is_object(v)
    for k in has_keys:
        cond = cond & J.has_key(v, k)
    for k, val in equals.items():
        cond = cond & (F.coalesce(J.string(v, f"$.{k}") == F.lit(val), F.lit(False)))
    items = F.when(J.kind(v, "$.items") == "ARRAY",
                   F.size(F.try_variant_get(v, "$.items", "array<variant>")))
    df = ev.select("event_id", "time", "event_type", "user_id", "value", items.cast("int").alias("item_count"),
                   cond.alias("keep"))
    return one_per_event(df.filter("keep").drop("keep"))
