"""Definitions of the live views.

Views of the event log are computed from the table of events stored so far, in which each
event stands once (``core.store_new``).  A micro-batch recomputes the minutes or windows that
its new events touch, or adds its own counts and sketches, so late events count like any other.

Sessions are joined with those known so far, and retries are searched among the stored events
near the new ones.  The last n samples per key are kept with ``applyInPandasWithState``.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions import jsonpath as J
from eventide.functions import timeutil as tu
from eventide.operators.behavior import sessionize
from eventide.operators.dedupe import CONTENT, drop_retries


def minute_key(events: DataFrame) -> DataFrame:
    return events.withColumn("minute", F.date_trunc("minute", "time"))


def minute_metrics(events: DataFrame) -> DataFrame:
    """Per ``minute`` and event type: events and exact distinct users."""
    return events.groupBy("minute", "event_type").agg(F.count(F.lit(1)).alias("count"),
                                                      F.count_distinct("user_id").alias("unique_users"))


def window_key(events: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Each event once for every sliding window that it lies in."""
    return (events.withColumn("w", F.window("time", size, slide))
                  .withColumns({"window_start": F.col("w.start"), "window_end": F.col("w.end")}).drop("w"))


def window_aggregates(events: DataFrame) -> DataFrame:
    """Per window and event type: events, value sum, distinct users."""
    return events.groupBy("window_start", "window_end", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum"),
        F.count_distinct("user_id").alias("unique_users"))


def metric_minute_sums(samples: DataFrame) -> DataFrame:
    """Per minute and metric: samples, sum, min and max (every row counts)."""
    return samples.groupBy(F.date_trunc("minute", "time").alias("minute"), "metric_name").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("metric_value").alias("value_sum"),
        F.min("metric_value").alias("min_value"), F.max("metric_value").alias("max_value"))


def hourly_user_sketches(events: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per UTC hour, a HyperLogLog sketch of its users; sketches of several batches can be merged."""
    return (events.filter(F.col("user_id").isNotNull()).groupBy(F.date_trunc("hour", "time").alias("hour"))
                  .agg(F.hll_sketch_agg("user_id", log2_size).alias("users")))


SESSION_KEY = ["user_id", "session_start"]
SESSIONS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("session_start", T.TimestampType()),
                         T.StructField("session_end", T.TimestampType()), T.StructField("events", T.LongType()),
                         T.StructField("deleted", T.BooleanType()), T.StructField("closed", T.BooleanType())])


def joined_sessions(parts: DataFrame, gap: str = "30m") -> DataFrame:
    """Sessions of all events from the sessions of several sets of them: parts at most ``gap`` apart are one."""
    w = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = reach.isNull() | (F.unix_micros("session_start") - F.unix_micros(reach) > tu.micros(tu.period(gap)))
    first = F.max(F.col("first")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (parts.select("user_id", "session_start", "session_end", "events")
                 .withColumn("first", F.when(apart, F.col("session_start"))).withColumn("session_start", first)
                 .groupBy(*SESSION_KEY).agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events")))


def session_changes(known: DataFrame, new: DataFrame, closed_before: Column, gap: str = "30m") -> DataFrame:
    """What new events change in the ``known`` sessions: new, grown and newly closed ones, and a ``deleted`` row
    for each start that is gone as its session was joined to an earlier one.

    A session is closed when it ended before ``closed_before``; a late event may still change it."""
    added = sessionize(new.withColumn("page", F.lit(None).cast("string")), gap)
    now = (joined_sessions(known.select(*SESSIONS.names[:4]).unionByName(added.drop("pages")), gap)
           .withColumn("closed", F.col("session_end") < closed_before))
    both = now.alias("n").join(known.alias("k"), SESSION_KEY, "full")
    gone = F.col("n.session_end").isNull()
    same = (F.col("n.events") == F.col("k.events")) & (F.col("n.closed") == F.col("k.closed"))
    # a deleted row keeps its end, so that a search by end finds it along with the row it replaces
    return both.filter(~F.coalesce(same, F.lit(False))).select(
        *SESSION_KEY, F.coalesce("n.session_end", "k.session_end").alias("session_end"),
        F.coalesce("n.events", F.lit(0)).cast("long").alias("events"), gone.alias("deleted"),
        F.coalesce("n.closed", F.lit(False)).alias("closed"))


# ------------------------------------------------------------------ latency buffers

LATENCY_STATE = T.StructType([T.StructField("t", T.ArrayType(T.LongType())),
                              T.StructField("id", T.ArrayType(T.LongType())),
                              T.StructField("lat", T.ArrayType(T.DoubleType()))])
LATENCY_OUT = T.StructType([T.StructField("endpoint", T.StringType()), T.StructField("samples", T.LongType()),
                            T.StructField("avg_latency", T.LongType()), T.StructField("p95", T.DoubleType()),
                            T.StructField("max_latency", T.DoubleType()), T.StructField("slow", T.LongType())])


def latency_sample_stream(stream: DataFrame) -> DataFrame:
    v = J.parse("properties")
    return (stream.select(J.string(v, "$.endpoint").alias("endpoint"), F.unix_micros("time").alias("t"),
                          "event_id", J.number(v, "$.responseTime").alias("lat"))
                  .filter(F.col("endpoint").isNotNull() & F.col("lat").isNotNull()))


def _latency_update(n: int):
    def update(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            t, ids, lat = state.get
            buf = pd.DataFrame({"t": list(t), "event_id": list(ids), "lat": list(lat)})
        else:
            buf = pd.DataFrame({"t": pd.Series(dtype="int64"), "event_id": pd.Series(dtype="int64"),
                                "lat": pd.Series(dtype="float64")})
        for pdf in pdfs:
            # Merge each chunk and cut back to n, so memory stays bounded by n plus a chunk.
            buf = pd.concat([buf, pdf[["t", "event_id", "lat"]]], ignore_index=True)
            buf = (buf.drop_duplicates("event_id")
                      .sort_values(["t", "event_id"], ascending=False).head(n))
        state.update((buf["t"].astype("int64").tolist(), buf["event_id"].astype("int64").tolist(),
                      buf["lat"].astype("float64").tolist()))
        s = sorted(buf["lat"].tolist())
        size = len(s)
        yield pd.DataFrame({
            "endpoint": [key[0]], "samples": [size],
            "avg_latency": [int(sum(s) / size // 1)],
            "p95": [s[int(size * 0.95 // 1)]], "max_latency": [s[-1]],
            "slow": [sum(1 for x in s if x >= 300)]})

    return update


def latency_stats(stream: DataFrame, n: int = 100) -> DataFrame:
    """Per endpoint, statistics of its ``n`` latest samples, updated per micro-batch.

    State per endpoint is the ``n`` latest (time, event_id, latency) triples, so it
    never grows with the stream; a re-delivered sample is recognised by its id."""
    return (latency_sample_stream(stream).groupBy("endpoint")
                .applyInPandasWithState(_latency_update(n), LATENCY_OUT, LATENCY_STATE, "update",
                                        GroupStateTimeout.NoTimeout))


# ------------------------------------------------------------------ retry detection


def content_key(events: DataFrame) -> DataFrame:
    """``event_id``, ``time`` and ``content``, which is equal for events of equal content."""
    parts = [F.coalesce(F.sha2(F.col(c).cast("string"), 256), F.lit("null")) for c in CONTENT]
    return events.select("event_id", "time", F.sha2(F.concat(*parts), 256).alias("content"))


def find_retries(table: DataFrame, new: DataFrame, within: str = "5s") -> DataFrame:
    """``event_id`` and ``time`` of retries among the new events and among those that a new event makes retries.

    Both tables are made by ``content_key``, and ``table`` includes ``new``.  Only events of the same content and
    hour as a new one, give or take ``within``, are compared."""
    w, hour = tu.micros(tu.period(within)), F.lit(3_600_000_000)
    u = F.unix_micros("time")
    hours = F.sequence(F.floor((u - w) / hour), F.floor((u + w) / hour))
    touched = new.select("content", F.explode(hours).alias("hour")).distinct()
    near = (table.select("event_id", "time", "content", F.floor(u / hour).alias("hour"))
                 .join(touched, ["content", "hour"], "left_semi").select("event_id", "time", "content"))
    kept = drop_retries(near, within, content=["content"])
    return near.join(kept, ["event_id", "time"], "left_anti").select("event_id", "time")
