"""Runnable streaming jobs over the stored tables read as file streams.

Each job runs its stream until everything available has been processed (the
catch-up run of a continuous job) and returns the maintained table.  Passing the
same ``root`` again resumes from the checkpoints there: only files added since are
read, and state (counters, buffers, seen ids) carries over.  Without ``root`` a new
run folder is used.  ``live=True`` keeps the query running with its refresh trigger
instead and returns the running query.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import timeutil as tu
from eventide.operators import alerts as al
from eventide.operators import ingest as ig
from eventide.session import concurrently, run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src
from eventide.streaming import core as sc
from eventide.streaming import jobs as sj

AS_OF = tu.instant("2026-12-01T00:00:00")
HISTORY_START = tu.instant("2026-09-01T00:00:00")


def _setup(spark: SparkSession, job: str, root: str | None) -> str:
    use_utc(spark)
    return root or run_folder(spark, job)


def live_event_feed(spark, base, root=None, predicate=None, subscriber="errors_and_purchases",
                    max_files_per_trigger=None):
    """Publish stored events to one subscriber's append-only table, once per event.

    Every subscriber has its own sink and checkpoint under ``root``; the default
    subscriber takes errors and purchases."""
    root = _setup(spark, "live_feed", root)
    pred = F.col("event_type").isin("error", "purchase") if predicate is None else predicate
    stream = src.stream_table(spark, base, "tracked_events", max_files_per_trigger).filter(pred).select(*FEED)
    return _stored_events(spark, f"{root}/{subscriber}", stream).select(*FEED)


FEED = ["event_id", "time", "event_type", "user_id", "session_id", "page", "value", "properties"]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A log of micro-batches, empty when no batch has come yet."""
    return spark.read.schema(schema).parquet(path) if st.exists(spark, path) else spark.createDataFrame([], schema)


def _stored_events(spark, root, stream, then=None) -> DataFrame:
    """Add the new events of the stream to the table under ``root``, each once, and return the table."""
    path = f"{root}/events"
    sc.run(stream.writeStream.foreachBatch(sc.store_new(path, then)), f"{root}/checkpoint")
    return sc.stored(spark, path, stream.schema) if st.exists(spark, path) else spark.createDataFrame([], stream.schema)


def _changelog_job(spark, root, name, df, keys, mode="update"):
    path = f"{root}/{name}/log"
    sc.to_changelog(df, path, f"{root}/{name}/checkpoint", mode)
    if not st.exists(spark, path):
        return spark.createDataFrame([], df.schema)
    return sc.latest(spark, path, keys, df.schema)


def _recompute(log: str, key, bucket: str, build, reach_days: int = 0):
    """Step of ``store_new`` that computes anew every bucket with new events, and logs it.

    ``key`` adds the column ``bucket`` to events.  A bucket may reach ``reach_days`` beyond the date of an event."""
    sink = sc.changelog_sink(log)

    def then(table: DataFrame, new: DataFrame, batch_id: int) -> None:
        dates = {r[0] + timedelta(days=k) for r in new.select(st.DATE_COL).distinct().collect()
                 for k in range(-reach_days, reach_days + 1)}
        touched = key(new).select(bucket).distinct()
        sink(build(key(table.filter(F.col(st.DATE_COL).isin(list(dates)))).join(touched, bucket, "left_semi")), batch_id)

    return then


def stream_minute_metrics(spark, base, root=None, max_files_per_trigger=None, live=False):
    """Continuously updated per-minute events and unique users by type.

    With ``live`` the query keeps running and refreshes every 10 seconds."""
    root = f"{_setup(spark, 'minute_metrics', root)}/minute_metrics"
    stream = (src.stream_table(spark, base, "tracked_events", max_files_per_trigger)
                 .select("event_id", "time", "event_type", "user_id"))
    then = _recompute(f"{root}/log", sj.minute_key, "minute", sj.minute_metrics)
    if live:
        return sc.run(stream.writeStream.foreachBatch(sc.store_new(f"{root}/events", then)), f"{root}/checkpoint",
                      until_done=False, processing_time="10 seconds")
    events = _stored_events(spark, root, stream, then)
    if not st.exists(spark, f"{root}/log"):
        return sj.minute_metrics(sj.minute_key(events))
    return sc.latest(spark, f"{root}/log", ["minute", "event_type"])


def _count_by(column: str, path: str):
    """Step of ``store_new`` that logs how many new events each value of ``column`` has."""
    sink = sc.changelog_sink(path)
    return lambda table, new, batch_id: sink(new.groupBy(column).agg(F.count(F.lit(1)).alias("events")), batch_id)


def _total_by(spark, column: str, path: str) -> DataFrame:
    log = _read(spark, path, T.StructType([T.StructField(column, T.StringType()), T.StructField("events", T.LongType())]))
    return log.groupBy(column).agg(F.sum("events").alias("events"))


def stream_running_counts(spark, base, root=None, max_files_per_trigger=None):
    """Running per-type event counters plus a total row (event_type NULL)."""
    root = _setup(spark, "running_counts", root)
    stream = (src.stream_table(spark, base, "tracked_events", max_files_per_trigger)
                 .select("event_id", "time", "event_type"))
    _stored_events(spark, root, stream, _count_by("event_type", f"{root}/counts"))
    per = _total_by(spark, "event_type", f"{root}/counts")
    total = per.agg(F.lit(None).cast("string").alias("event_type"),
                    F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"))
    return per.unionByName(total)


def stream_window_aggregates(spark, base, root=None, max_files_per_trigger=None):
    """Ten-minute windows every five minutes per event type."""
    root = _setup(spark, "window_aggregates", root)
    stream = (src.stream_table(spark, base, "tracked_events", max_files_per_trigger)
                 .select("event_id", "time", "event_type", "user_id", "value"))
    then = _recompute(f"{root}/log", sj.window_key, "window_start", sj.window_aggregates, reach_days=1)
    events = _stored_events(spark, root, stream, then)
    if not st.exists(spark, f"{root}/log"):
        return sj.window_aggregates(sj.window_key(events))
    return sc.latest(spark, f"{root}/log", ["window_start", "window_end", "event_type"])


def _log_batches(spark, root, stream: DataFrame, build) -> DataFrame:
    """Log ``build(batch)`` of every micro-batch of the stream, and return the log."""
    sink = sc.changelog_sink(f"{root}/log")
    sc.run(stream.writeStream.foreachBatch(lambda batch, batch_id: sink(build(batch), batch_id)), f"{root}/checkpoint")
    return _read(spark, f"{root}/log", build(spark.createDataFrame([], stream.schema)).schema)


def stream_metric_minute_stats(spark, base, root=None, max_files_per_trigger=None):
    """Per-minute count, mean, min and max of every metric."""
    root = _setup(spark, "metric_minute_stats", root)
    stream = src.stream_table(spark, base, "metric_samples", max_files_per_trigger)
    samples = F.sum("samples")
    return (_log_batches(spark, root, stream, sj.metric_minute_sums).groupBy("minute", "metric_name")
            .agg(samples.alias("samples"), (F.sum("value_sum").cast("double") / samples).alias("mean_value"),
                 F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")))


def stream_approx_active_users(spark, base, root=None, max_files_per_trigger=None):
    """Approximate distinct users per hour, from one sketch of fixed size per hour and batch."""
    root = _setup(spark, "approx_active_users", root)
    stream = src.stream_table(spark, base, "tracked_events", max_files_per_trigger).select("time", "user_id")
    return (_log_batches(spark, root, stream, sj.hourly_user_sketches).groupBy("hour")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_users")))


def stream_top_pages(spark, base, root=None, max_files_per_trigger=None, k=10):
    """All-time top pages by events, with distinct users, maintained from the stream.

    Counts per page are kept up to date; users are counted for the ``k`` top pages only."""
    root = _setup(spark, "top_pages", root)
    stream = (src.stream_table(spark, base, "tracked_events", max_files_per_trigger)
                 .select("event_id", "time", "page", "user_id").filter(F.col("page").isNotNull()))
    events = _stored_events(spark, root, stream, _count_by("page", f"{root}/counts"))
    top = (_total_by(spark, "page", f"{root}/counts").withColumnRenamed("events", "pageviews")
           .orderBy(F.desc("pageviews"), F.asc("page")).limit(k))
    users = (events.join(F.broadcast(top.select("page")), "page", "left_semi")
                   .groupBy("page").agg(F.count_distinct("user_id").alias("unique_users")))
    w = Window.orderBy(F.desc("pageviews"), F.asc("page"))  # k rows
    return top.join(users, "page").select(F.row_number().over(w).cast("int").alias("rank"), "page", "pageviews", "unique_users")


def stream_latency_stats(spark, base, root=None, max_files_per_trigger=None, n=100):
    """Per endpoint, statistics of its last ``n`` response times kept as bounded state."""
    root = _setup(spark, "latency_stats", root)
    stream = src.stream_table(spark, base, "tracked_events", max_files_per_trigger)
    return _changelog_job(spark, root, "latency_stats", sj.latency_stats(stream, n), ["endpoint"])


def _log_sessions(log: str, gap: str, settle: str):
    """Step of ``store_new`` that logs the sessions that a micro-batch changes or closes.

    Sessions close ``gap`` and ``settle`` behind the newest event.  Those that ended before all new events and
    had closed before stay as they are, so they are not read."""
    sink = sc.changelog_sink(log)
    schema = T.StructType([*sj.SESSIONS.fields, T.StructField(sc.BATCH_COL, T.LongType())])
    idle, rest = tu.micros(tu.period(gap)), tu.micros(tu.period(gap) + tu.period(settle))

    def then(table: DataFrame, new: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        oldest, newest = new.agg(F.unix_micros(F.min("time")), F.unix_micros(F.max("time"))).first()
        if oldest is None:
            return
        known = spark.createDataFrame([], schema)
        if st.exists(spark, log):
            known = spark.read.schema(schema).parquet(log).filter(F.col(sc.BATCH_COL) < batch_id)
            before = known.agg(F.unix_micros(F.max("session_end"))).first()[0]
            if before is not None:
                newest = max(newest, before)
                known = known.filter(F.col("session_end") >= F.timestamp_micros(F.lit(min(oldest - idle, before - rest))))
        known = sc.latest_rows(known, sj.SESSION_KEY).filter(~F.col("deleted"))
        sink(sj.session_changes(known, new, F.timestamp_micros(F.lit(newest - rest)), gap), batch_id)

    return then


def stream_sessionize(spark, base, root=None, max_files_per_trigger=None, gap="30m", settle="7d"):
    """User sessions split by more than ``gap`` of inactivity, from the event stream.

    The log reports a session as closed ``settle`` after it ended; later events still count and replace its row."""
    root = _setup(spark, "sessionize", root) + "/sessions"
    stream = (src.stream_table(spark, base, "tracked_events", max_files_per_trigger)
                 .select("event_id", "time", "user_id").filter(F.col("user_id").isNotNull()))
    _stored_events(spark, root, stream, _log_sessions(f"{root}/log", gap, settle))
    log = _read(spark, f"{root}/log", T.StructType([*sj.SESSIONS.fields, T.StructField(sc.BATCH_COL, T.LongType())]))
    return (sc.latest_rows(log, sj.SESSION_KEY).filter(~F.col("deleted"))
            .select("user_id", "session_start", "session_end", "events"))


def _write_kept(root: str, within: str):
    """``foreachBatch`` function that stores the events of a micro-batch which are neither copies nor retries.

    ``seen`` has the key of every event, and ``retries`` the retries found by each batch.  Among them are events
    stored before, when a late event shows that they were retries."""

    def write(batch: DataFrame, batch_id: int) -> None:
        def then(table: DataFrame, new: DataFrame, batch_id: int) -> None:
            ids, found = ["event_id", "time"], f"{root}/retries/{sc.BATCH_COL}={batch_id}"
            sj.find_retries(table, new, within).write.mode("overwrite").parquet(found)
            retries = new.sparkSession.read.schema(new.select(*ids).schema).parquet(found)
            kept = batch.dropDuplicates(ids).join(new.select(*ids).join(retries, ids, "left_anti"), ids, "left_semi")
            (st.with_date(kept).write.mode("overwrite").partitionBy(st.DATE_COL)
               .parquet(f"{root}/events/{sc.BATCH_COL}={batch_id}"))

        sc.store_new(f"{root}/seen", then)(sj.content_key(batch), batch_id)

    return write


def stream_dedupe_events(spark, base, root=None, max_files_per_trigger=None, within="5s"):
    """Store the event stream without re-delivered copies and retried inserts, however late events come."""
    root = _setup(spark, "stream_dedupe", root)
    stream = src.stream_table(spark, base, "tracked_events", max_files_per_trigger)
    sc.run(stream.writeStream.foreachBatch(_write_kept(root, within)), f"{root}/checkpoint")
    columns = ["event_id", "time", "event_type", "user_id"]
    if not st.exists(spark, f"{root}/events"):
        return spark.createDataFrame([], src.EVENTS).select(*columns)
    retries = _read(spark, f"{root}/retries", src.EVENTS).select("event_id", "time")
    return sc.stored(spark, f"{root}/events", src.EVENTS).join(retries, ["event_id", "time"], "left_anti").select(*columns)


def stream_alert_evaluation(spark, base, root=None, max_files_per_trigger=None, first_tick=None, last_tick=AS_OF):
    """Firing (rule, minute) pairs from rules evaluated over the metric sample stream.

    Each micro-batch adds its per-minute sums to a changelog; evaluation reads the
    summed minutes with the rule table as a small static input, so the result does
    not depend on how the stream was cut into batches."""
    root = _setup(spark, "stream_alerts", root)
    first_tick = first_tick or (HISTORY_START + timedelta(minutes=1))
    stream = src.stream_table(spark, base, "metric_samples", max_files_per_trigger)
    path = f"{root}/minute_sums"
    sink = sc.changelog_sink(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(al.minute_sums(batch), batch_id)

    sc.run(stream.writeStream.foreachBatch(write), f"{root}/checkpoint")
    sums = (spark.read.parquet(path).groupBy("metric_name", "m")
                 .agg(F.sum("s").alias("s"), F.sum("c").alias("c")))
    ev = al.evaluate_minutes(src.rules(spark, base), sums, first_tick, last_tick)
    return ev.filter("firing").select("rule_id", "tick", "samples", "mean_value")


# ------------------------------------------------------------------ request stream

ACCEPTED = T.StructType([T.StructField("content", T.StringType()), T.StructField("request_id", T.LongType()),
                         T.StructField("received_at", T.TimestampType())])


def request_keys(accepted: DataFrame) -> DataFrame:
    """``content`` (equal for equal route, body and address), ``request_id`` and ``received_at``."""
    parts = [F.coalesce(F.sha2(F.col(c), 256), F.lit("null")) for c in ("route", "body", "ip_address")]
    return accepted.filter(F.col("received_at").isNotNull()).select(F.sha2(F.concat(*parts), 256).alias("content"),
                                                                    "request_id", "received_at")


def find_retries(keys: DataFrame, window: str = "60s") -> DataFrame:
    """``request_id`` of the rows received at most ``window`` after one of a smaller id and equal ``content`` that is no
    retry itself.  Rows with ``known`` set are no retries."""
    w = tu.micros(tu.period(window))

    def run(batches):
        import bisect

        import pyarrow as pa

        content, first = None, []  # (time, id) of the requests with this content that are no retries, by time
        for batch in batches:
            found = []
            for own, rid, t, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != content:
                    content, first = own, []
                near = first[bisect.bisect_left(first, (t - w, -(2 ** 63))): bisect.bisect_right(first, (t, 2 ** 63))]
                if not known and any(i < rid for _, i in near):
                    found.append(rid)
                else:
                    bisect.insort(first, (t, rid))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["request_id"])

    return (keys.select("content", "request_id", F.unix_micros("received_at").alias("t"), "known")
                .repartition("content").sortWithinPartitions("content", "request_id")
                .mapInArrow(run, "request_id long").distinct())


def mark_retries(batch: DataFrame, path: str, is_earlier: Column, window: str = "60s") -> DataFrame:
    """The requests of a batch with ``duplicate``: whether they repeat an accepted one, of this batch or of those rows at ``path``
    that ``is_earlier`` selects.

    Only the dates that the window of some request reaches are searched, however late it comes."""
    spark = batch.sparkSession
    keys = request_keys(batch.filter(F.col("status") == "accepted"))
    rows = keys.withColumn("known", F.lit(False))
    if st.exists(spark, path):
        reach = F.array(F.to_date("received_at"), F.to_date(F.col("received_at") - F.expr(f"interval {tu.micros(tu.period(window))} microseconds")))
        dates = [r[0] for r in keys.select(F.explode(reach)).distinct().collect()]
        earlier = sc.stored(spark, path, ACCEPTED).filter(is_earlier & F.col(st.DATE_COL).isin(dates))
        rows = rows.unionByName(earlier.select(*ACCEPTED.names, F.lit(True).alias("known")))
    retries = find_retries(rows, window).withColumn("duplicate", F.lit(True))
    return batch.join(retries, "request_id", "left").withColumn("duplicate", F.coalesce("duplicate", F.lit(False)))


def _write_request_batch(root: str):
    """``foreachBatch`` writer of the request stream: status, stored rows and
    quarantine of one micro-batch, each under that batch's own ``batch_id``
    partition, so replaying a batch after a failure replaces instead of adding."""
    from eventide.plans.ingest import QUARANTINE

    def write(batch: DataFrame, batch_id: int) -> None:
        # Several tables come from one micro-batch: keep it for the duration of the
        # batch instead of validating and comparing its requests for every write.
        # Counting fills the copy; else the two sides of the next join would both validate.
        batch.persist().count()
        marked = mark_retries(batch, f"{root}/accepted", F.col(sc.BATCH_COL) < batch_id).persist()
        try:
            _write_all(marked, batch_id)
        finally:
            marked.unpersist()
            batch.unpersist()

    def _write_all(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("batch_id", F.lit(batch_id))
        status = F.when(F.col("duplicate"), "duplicate").otherwise(F.col("status"))
        rows = F.when(F.col("duplicate"), F.lit(0)).otherwise(F.col("rows_written")).cast("bigint")
        (marked.select("request_id", "route", "received_at", status.alias("status"), rows.alias("rows_written"),
                       "reason")
               .write.mode("overwrite").parquet(f"{root}/status/batch_id={batch_id}"))
        good = (marked.filter((F.col("status") == "accepted") & ~F.col("duplicate"))
                      .withColumn("v", ig.body_variant()))
        rows = ig.stored_rows(good)

        # Without the rebalancing every task would write a file for each date it holds.
        def by_date_and_batch(df: DataFrame, path: str, time_col: str = "time") -> None:
            (st.with_date(df, time_col).hint("rebalance", st.DATE_COL).withColumn("batch_id", F.lit(batch_id))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(st.DATE_COL, "batch_id").parquet(path))

        concurrently(
            lambda: (st.with_date(request_keys(good), "received_at").hint("rebalance", st.DATE_COL).write.mode("overwrite").partitionBy(st.DATE_COL)
                     .parquet(f"{root}/accepted/batch_id={batch_id}")),
            lambda: by_date_and_batch(rows["events"], f"{root}/events"),
            lambda: by_date_and_batch(rows["metrics"], f"{root}/metrics"),
            lambda: by_date_and_batch(rows["lenient_events"], f"{root}/lenient_events"),
            lambda: rows["rules"].hint("rebalance").write.mode("overwrite").parquet(f"{root}/new_rules/batch_id={batch_id}"),
            lambda: by_date_and_batch(marked.filter(F.col("status") == "rejected").select(*QUARANTINE),
                                      f"{root}/quarantine", "received_at"),
        )

    return write


def stream_ingest_requests(spark, base, root=None, max_files_per_trigger=None):
    """Ingest the request log as a stream into event, metric, rule and quarantine
    tables.  A client retry (same route, body and address as an earlier accepted
    request received at most 60 s before) is marked 'duplicate' and writes nothing.
    Requests may come any time after their receipt.
    Returns request_id, status and rows_written of every request processed so far."""
    root = _setup(spark, "stream_ingest", root)
    stream = src.stream_table(spark, base, "ingest_requests", max_files_per_trigger)
    requests = ig.validate_requests(stream).drop("v")
    sc.run(requests.writeStream.foreachBatch(_write_request_batch(root)), f"{root}/checkpoint")
    status = spark.read.parquet(f"{root}/status")
    return status.select("request_id", "status", "rows_written")


def registered_rules(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The rule table after the rule requests streamed so far: existing rules plus
    accepted requests numbered by request id."""
    new = spark.read.parquet(f"{root}/new_rules").drop("batch_id").withColumn("reason", F.lit(None).cast("string"))
    return ig.register_rules(src.rules(spark, base), new)
