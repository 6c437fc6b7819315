"""Table jobs: the stored, date-partitioned tables and their upkeep.

Jobs write under a run folder of the shared root (``spark.checkpoint.dir``), build
their result there and return it read back, so what a caller sees is what is stored.

* ``store_table`` / ``partitioned_range_scan`` - write a table by UTC date and scan a
  closed time range touching only the dates it needs.
* ``apply_retention`` - drop whole date partitions past a retention period.
* ``compact_cold_partitions`` - rewrite old partitions into fewer sorted zstd files
  through a staging folder.
* ``refresh_rollup`` - the scheduled hourly / daily rollup refresh.
* ``retain_newest`` - cap the event store to its newest rows.
* ``dedupe_event_log`` - remove copies and retried inserts and store the result.
* ``export_rollup_files`` - CSV and JSON lines exports of the daily rollup.
* ``custom_sql_query`` - a caller's SQL with bound parameters over the tables.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import timeutil as tu
from eventide.operators import alerts as al
from eventide.operators import event_alerts as ea
from eventide.operators import events as E
from eventide.operators.dedupe import drop_retries
from eventide.plans.reports import DENSE_ALERT_EVALUATION
from eventide.session import concurrently, run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src

AS_OF = tu.instant("2026-12-01T00:00:00")

SERIES_TABLES = ["tracked_events", "page_views", "metric_samples"]
RETENTION_DAYS = {"tracked_events": 90, "page_views": 90, "metric_samples": 180}
SORT_KEYS = {"tracked_events": ["event_type", "time"], "page_views": ["page_url", "time"],
             "metric_samples": ["metric_name", "time"]}


def store_table(spark: SparkSession, df: DataFrame, path: str, time_col: str = "time") -> str:
    st.write_partitioned(df, path, time_col)
    return path


def partition_rows(spark: SparkSession, path: str) -> dict[date, int]:
    """Stored rows per date partition; only partition values and row counts are read."""
    if not st.list_dates(spark, path):
        return {}
    rows = st.read_partitioned(spark, path).groupBy(st.DATE_COL).count().collect()
    return {r[0]: r[1] for r in rows}


# --------------------------------------------------------------- range scan

def partitioned_range_scan(spark, base, start="2026-11-24T00:00:00", end="2026-11-30T12:00:00"):
    """Write the event log partitioned by UTC date, then read back rows in [start, end]."""
    use_utc(spark)
    path = f"{run_folder(spark, 'range_scan')}/tracked_events"
    store_table(spark, src.events(spark, base), path)
    return st.range_scan(spark, path, start, end, schema=src.EVENTS)


# --------------------------------------------------------------- retention

def apply_retention(spark: SparkSession, path: str, keep: str | timedelta, as_of=AS_OF) -> list[tuple[date, int, bool]]:
    """Drop date partitions whose whole day ends at or before ``as_of - keep``.

    Returns (date, rows, kept) for every partition present before the run; kept
    partitions are not touched, and a second run drops nothing more."""
    cutoff = tu.instant(as_of) - tu.period(keep)
    counts = partition_rows(spark, path)
    report = []
    for d in sorted(counts):
        kept = st.day_end(d) > cutoff
        if not kept:
            st.delete_partition(spark, path, d)
        report.append((d, counts[d], kept))
    return report


RETENTION_REPORT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("date", T.DateType()),
                                 T.StructField("rows", T.LongType()), T.StructField("kept", T.BooleanType())])


def apply_retention_job(spark, base, as_of=AS_OF, keep_days=None):
    """Store the three series tables by date, then apply their retention periods."""
    use_utc(spark)
    root = run_folder(spark, "retention")
    keep_days = keep_days or RETENTION_DAYS

    def one(name):
        path = f"{root}/{name}"
        store_table(spark, src.read_table(spark, base, name), path)
        return [(name, d, rows, kept)
                for d, rows, kept in apply_retention(spark, path, timedelta(days=keep_days[name]), as_of)]

    parts = concurrently(*[lambda n=name: one(n) for name in SERIES_TABLES])
    return spark.createDataFrame([row for part in parts for row in part], RETENTION_REPORT)


# --------------------------------------------------------------- compaction

def compact_cold(spark: SparkSession, path: str, as_of=AS_OF, older_than="7d", sort_by=None,
                 schema=None) -> list[tuple[date, int, int, bool]]:
    """Rewrite partitions whose day ends at or before ``as_of - older_than`` into fewer
    files sorted by ``sort_by`` and compressed with zstd.

    Cold partitions are written to a staging folder next to the table and swapped in
    one date at a time; warm partitions are never touched."""
    cutoff = tu.instant(as_of) - tu.period(older_than)
    before = partition_rows(spark, path)
    cold = [d for d in sorted(before) if st.day_end(d) <= cutoff]
    if cold:
        staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
        df = st.read_partitioned(spark, path, schema).filter(F.col(st.DATE_COL).isin(cold))
        st.write_partitioned(df, staging, sort_by=sort_by, compression="zstd")
        st.swap_partitions(spark, path, staging, cold)
        st.remove_tree(spark, staging)
    after = partition_rows(spark, path)
    return [(d, before[d], after.get(d, 0), d in cold) for d in sorted(before)]


COMPACTION_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType()),
    T.StructField("compacted", T.BooleanType())])


def compact_cold_partitions(spark, base, as_of=AS_OF, older_than="7d"):
    """Store the three series tables by date, then compact their cold partitions."""
    use_utc(spark)
    root = run_folder(spark, "compaction")
    def one(name):
        path = f"{root}/{name}"
        store_table(spark, src.read_table(spark, base, name), path)
        return [(name, *row) for row in compact_cold(spark, path, as_of, older_than, SORT_KEYS[name],
                                                     src.SCHEMAS[name])]

    parts = concurrently(*[lambda n=name: one(n) for name in SERIES_TABLES])
    return spark.createDataFrame([row for part in parts for row in part], COMPACTION_REPORT)


# --------------------------------------------------------------- rollup refresh

GRAINS = {"hour": (timedelta(hours=1), lambda ev: E.hourly_rollup(ev)),
          "day": (timedelta(days=1), lambda ev: E.daily_rollup(ev))}


def refresh_rollup(spark: SparkSession, events: DataFrame, target: str, grain: str, lo, hi) -> None:
    """Recompute from ``events`` the ``grain`` buckets lying wholly in ``[lo, hi)`` and
    rewrite them in the rollup table at ``target`` (partitioned by date).

    Each touched date is rebuilt from its untouched buckets plus the recomputed ones
    in a staging folder and swapped in, so buckets outside the range stay as they
    were and buckets left without events disappear."""
    width, build = GRAINS[grain]
    lo, hi = tu.instant(lo), tu.instant(hi)
    w = width.total_seconds()
    first = datetime.fromtimestamp(-(-lo.timestamp() // w) * w, tz=timezone.utc)
    last = datetime.fromtimestamp((hi.timestamp() // w) * w, tz=timezone.utc)
    if last <= first:
        return
    in_range = (F.col("time") >= F.lit(first)) & (F.col("time") < F.lit(last))
    fresh = build(events.filter(in_range))
    days = []
    d = first.date()
    while datetime(d.year, d.month, d.day, tzinfo=first.tzinfo) < last:
        days.append(d)
        d += timedelta(days=1)
    parts = [fresh]
    if st.list_dates(spark, target):
        old = st.read_partitioned(spark, target).filter(F.col(st.DATE_COL).isin(days)).drop(st.DATE_COL)
        keep = ~((F.col(grain) >= F.lit(first)) & (F.col(grain) < F.lit(last)))
        parts.insert(0, old.filter(keep).select(*fresh.columns))
    staging = f"{target.rstrip('/')}_staging_{uuid.uuid4().hex}"
    new = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    st.write_partitioned(new, staging, grain)
    st.swap_partitions(spark, target, staging, days)
    st.remove_tree(spark, staging)


def refresh_windows(grain: str, first_run, last_run):
    """The scheduled ranges: hourly runs R recompute [R - 1 day, R - 1 hour); daily
    runs recompute [R - 7 days, R - 1 day)."""
    step, back, lag = ((timedelta(hours=1), timedelta(days=1), timedelta(hours=1)) if grain == "hour"
                       else (timedelta(days=1), timedelta(days=7), timedelta(days=1)))
    r, end = tu.instant(first_run), tu.instant(last_run)
    out = []
    while r <= end:
        out.append((r - back, r - lag))
        r += step
    return out


def run_refresh_schedule(spark, events: DataFrame, target: str, grain: str, first_run, last_run,
                         merge: bool = True) -> None:
    """Run the refresh policy for every scheduled run time in order.

    With ``merge`` (the default when replaying a schedule over a fixed event table),
    overlapping consecutive ranges are refreshed as one range, which gives the same
    table as running them one by one because every run recomputes from the same input."""
    windows = refresh_windows(grain, first_run, last_run)
    if merge:
        merged = []
        for lo, hi in windows:
            if merged and lo <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
            else:
                merged.append((lo, hi))
        windows = merged
    for lo, hi in windows:
        refresh_rollup(spark, events, target, grain, lo, hi)


def refresh_hourly_rollup(spark, base, first_run="2026-11-28T00:00:00", last_run=AS_OF):
    """Hourly rollup table after the hourly refresh policy has run over the schedule."""
    use_utc(spark)
    target = f"{run_folder(spark, 'hourly_rollup')}/events_hourly"
    run_refresh_schedule(spark, src.events(spark, base), target, "hour", first_run, last_run)
    return st.read_partitioned(spark, target).drop(st.DATE_COL)


def refresh_daily_rollup(spark, base, first_run="2026-11-20T00:00:00", last_run=AS_OF):
    """Daily rollup table after the daily refresh policy has run over the schedule."""
    use_utc(spark)
    target = f"{run_folder(spark, 'daily_rollup')}/events_daily"
    run_refresh_schedule(spark, src.events(spark, base), target, "day", first_run, last_run)
    return st.read_partitioned(spark, target).drop(st.DATE_COL)


# --------------------------------------------------------------- event store upkeep

def retain_newest(spark: SparkSession, path: str, n: int = 10000) -> None:
    """Rewrite the date-partitioned event table at ``path`` with only its ``n`` newest
    events (one row per event).  The cap is the feature: ``n`` rows are kept.

    The oldest event to keep is found from ids and times alone; the table is then only filtered, so no task sorts it."""
    dates = st.list_dates(spark, path)
    df = st.read_partitioned(spark, path, src.EVENTS).drop(st.DATE_COL)
    at = F.unix_micros("time")
    newest = df.select(at.alias("t"), "event_id").distinct().orderBy(F.desc("t"), F.desc("event_id")).limit(n)
    edge = newest.agg(F.min(F.struct("t", "event_id")).alias("edge")).select("edge.*").first()
    top = df
    if edge.t is not None:
        since = F.timestamp_micros(F.lit(edge.t))
        top = df.filter((F.col("time") >= since) & ((F.col("time") > since) | (F.col("event_id") >= edge.event_id))).distinct()
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    st.write_partitioned(top, staging)
    st.swap_partitions(spark, path, staging, sorted(set(dates) | set(st.list_dates(spark, staging))))
    st.remove_tree(spark, staging)


def retain_newest_events(spark, base, n=10000):
    """Store the event log by date, then cap it to its newest ``n`` events."""
    use_utc(spark)
    path = f"{run_folder(spark, 'retain_newest')}/tracked_events"
    store_table(spark, src.events(spark, base), path)
    retain_newest(spark, path, n)
    return st.read_partitioned(spark, path, src.EVENTS).drop(st.DATE_COL)


def dedupe_event_log(spark, base, within="5s"):
    """Remove re-delivered copies and retried inserts; store the result by date."""
    use_utc(spark)
    path = f"{run_folder(spark, 'dedupe')}/tracked_events"
    store_table(spark, drop_retries(src.events(spark, base), within), path)
    return st.read_partitioned(spark, path, src.EVENTS).drop(st.DATE_COL)


# --------------------------------------------------------------- alert history

HISTORY_START = tu.instant("2026-09-01T00:00:00")


def build_alert_history(spark, base, root=None, as_of=AS_OF):
    """Trigger / resolve episodes of every enabled rule over the whole history.

    Writes the alert history table and the rule table with updated
    ``last_triggered`` under ``root``; returns the history read back."""
    use_utc(spark)
    root = root or run_folder(spark, "alert_history")
    first = HISTORY_START + timedelta(minutes=1)
    rules = src.rules(spark, base)
    hist = al.alert_history(rules, src.metrics(spark, base), first, as_of)
    hist.write.mode("overwrite").parquet(f"{root}/alert_history")
    hist = spark.read.parquet(f"{root}/alert_history")
    al.rules_with_last_trigger(rules, hist).write.mode("overwrite").parquet(f"{root}/alert_rules")
    return hist


def event_metric_alerts(spark, base, root=None, as_of=AS_OF):
    """Trigger / resolve episodes of the rules on metrics computed from the event log, such as the error rate.

    Writes the alert history table under ``root`` and returns it read back."""
    use_utc(spark)
    root = root or run_folder(spark, "event_metric_alerts")
    events = E.one_per_event(src.events(spark, base).select("event_id", "time", "event_type", "user_id"))
    hist = ea.event_metric_history(src.rules(spark, base), events, HISTORY_START + timedelta(minutes=1), as_of)
    hist.write.mode("overwrite").parquet(f"{root}/alert_history")
    return spark.read.parquet(f"{root}/alert_history")


def alert_impact(spark, base, as_of=AS_OF):
    """What users went through during every alert episode, against the equally long time before."""
    use_utc(spark)
    folder = run_folder(spark, "alert_impact")
    al.alert_history(src.rules(spark, base), src.metrics(spark, base), HISTORY_START + timedelta(minutes=1), as_of).write.parquet(folder)
    events = E.one_per_event(src.events(spark, base).select("event_id", "time", "event_type", "user_id"))
    return ea.impact(spark.read.parquet(folder), events, as_of)


# --------------------------------------------------------------- export

ROLLUP_DAILY = T.StructType([
    T.StructField("day", T.TimestampType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.LongType()), T.StructField("unique_users", T.LongType()),
    T.StructField("unique_sessions", T.LongType()), T.StructField("avg_value", T.DoubleType())])

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# RFC 4180 style: quotes doubled inside quoted fields, and white space kept as data.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def export(df: DataFrame, folder: str, fmt: str) -> str:
    """Write ``df`` as CSV with a header (RFC 4180 quoting) or as JSON lines.

    Timestamps are ISO 8601 in UTC; NULL is an empty CSV field and a missing JSON
    member."""
    w = df.write.mode("overwrite").option("timestampFormat", ISO_TIMESTAMP)
    if fmt == "csv":
        (w.options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(folder))
    elif fmt == "json":
        w.json(folder)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
    return folder


def read_csv_export(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """An export read back.  A null marker that no text holds tells an empty field (NULL) from a quoted empty text."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True)
                 .option("nullValue", "\x00").option("emptyValue", "")
                 .option("timestampFormat", ISO_TIMESTAMP).csv(folder))


def export_rollup_files(spark, base):
    """Write the daily rollup as CSV and JSON lines; return the rows read back from CSV."""
    use_utc(spark)
    root = run_folder(spark, "export")
    roll = E.daily_rollup(src.events(spark, base))
    staged = f"{root}/daily_rollup"
    roll.write.parquet(staged)
    fixed = spark.read.parquet(staged)
    export(fixed, f"{root}/csv", "csv")
    export(fixed, f"{root}/json", "json")
    return read_csv_export(spark, f"{root}/csv", ROLLUP_DAILY)


# --------------------------------------------------------------- custom SQL

DEFAULT_CUSTOM_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM tracked_events
WHERE time > :since
GROUP BY event_type
ORDER BY events DESC, event_type
"""


def register_views(spark: SparkSession, base: str) -> list[str]:
    """Register the stored tables and the two rollups as temporary views."""
    names = []
    for name in ["tracked_events", "metric_samples", "page_views", "alert_rules"]:
        src.read_table(spark, base, name).createOrReplaceTempView(name)
        names.append(name)
    ev = src.events(spark, base)
    E.hourly_rollup(ev).createOrReplaceTempView("events_hourly")
    E.daily_rollup(ev).createOrReplaceTempView("events_daily")
    return names + ["events_hourly", "events_daily"]


def custom_sql(spark: SparkSession, base: str, query: str, params: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the tables with bound (never pasted) parameters."""
    use_utc(spark)
    register_views(spark, base)
    return spark.sql(query, args=params or {})


def custom_sql_query(spark, base, query=DEFAULT_CUSTOM_SQL, params=None):
    """Example: events and users per type over the last seven days, bound as a parameter."""
    return custom_sql(spark, base, query, params or {"since": AS_OF - timedelta(days=7)})


# --------------------------------------------------------------- DuckDB statements of the results

_EVENT_COLS = """event_id, "time" AT TIME ZONE 'UTC' AS "time", event_type, user_id, session_id, page, properties,
       value, ip_address, user_agent"""

PARTITIONED_RANGE_SCAN_SQL = f"""SELECT {_EVENT_COLS} FROM tracked_events
WHERE "time" AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-11-24 00:00:00' AND TIMESTAMP '2026-11-30 12:00:00'"""

_ROLLUP = """WITH ev AS (SELECT DISTINCT event_id, "time" AT TIME ZONE 'UTC' AS t, event_type, user_id, session_id, value
                FROM tracked_events)
SELECT date_trunc('{grain}', t) AS {grain}, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, CAST(sum(value) AS DOUBLE) / count(value) AS avg_value{extra}
FROM ev WHERE t >= TIMESTAMP '{lo}' AND t < TIMESTAMP '{hi}' GROUP BY 1, 2"""

REFRESH_HOURLY_ROLLUP_SQL = _ROLLUP.format(grain="hour", lo="2026-11-27 00:00:00", hi="2026-11-30 23:00:00",
                                           extra=", min(value) AS min_value, max(value) AS max_value")
REFRESH_DAILY_ROLLUP_SQL = _ROLLUP.format(grain="day", lo="2026-11-13 00:00:00", hi="2026-11-30 00:00:00", extra="")
EXPORT_ROLLUP_FILES_SQL = _ROLLUP.format(grain="day", lo="0001-01-01 00:00:00", hi="9999-12-31 00:00:00", extra="")

RETAIN_NEWEST_EVENTS_SQL = f"""SELECT DISTINCT {_EVENT_COLS} FROM tracked_events
ORDER BY "time" DESC, event_id DESC LIMIT 10000"""

DEDUPE_EVENT_LOG_SQL = f"""WITH d AS (SELECT DISTINCT {_EVENT_COLS} FROM tracked_events)
SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM d o WHERE o.event_id < d.event_id
    AND o.event_type IS NOT DISTINCT FROM d.event_type AND o.user_id IS NOT DISTINCT FROM d.user_id
    AND o.session_id IS NOT DISTINCT FROM d.session_id AND o.page IS NOT DISTINCT FROM d.page
    AND o.value IS NOT DISTINCT FROM d.value AND o.properties IS NOT DISTINCT FROM d.properties
    AND o.ip_address IS NOT DISTINCT FROM d.ip_address AND o.user_agent IS NOT DISTINCT FROM d.user_agent
    AND o."time" <= d."time" AND o."time" >= d."time" - INTERVAL 5 SECOND)"""

BUILD_ALERT_HISTORY_SQL = DENSE_ALERT_EVALUATION + """
SELECT rule_id AS alert_id, make_timestamp(m0 * 60000000) AS triggered_at, first_mean AS metric_value,
       CASE WHEN m1 < (SELECT t1 FROM bounds) THEN make_timestamp((m1 + 1) * 60000000) END AS resolved_at
FROM ep"""

ALERT_IMPACT_SQL = f"""WITH history AS ({BUILD_ALERT_HISTORY_SQL}),
ev AS (SELECT DISTINCT event_id, "time" AT TIME ZONE 'UTC' AS t, event_type, user_id FROM tracked_events),
span AS (SELECT alert_id, triggered_at AS a, resolved_at, coalesce(resolved_at, TIMESTAMP '2026-12-01 00:00:00') AS b FROM history)
SELECT alert_id, a AS triggered_at, resolved_at, count(*) FILTER (t >= a) AS events,
       count(*) FILTER (t >= a AND event_type = 'error') AS errors,
       count(DISTINCT user_id) FILTER (t >= a AND event_type = 'error') AS affected_users,
       count(*) FILTER (t < a) AS events_before, count(*) FILTER (t < a AND event_type = 'error') AS errors_before
FROM span LEFT JOIN ev ON t >= a - (b - a) AND t < b GROUP BY ALL"""
