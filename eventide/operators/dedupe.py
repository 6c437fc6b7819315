"""Removing re-delivered copies and retried inserts from the event log.

A re-delivery repeats an ``event_id``; a retried insert repeats the content under a
new id a few seconds later.  A row is a retry when another row with the same content
(NULL equal to NULL) and a smaller ``event_id`` lies at most ``within`` before it,
ties in time included.  A chain of retries therefore keeps only its first row.

Identical content can be very common (a monitoring probe sending the same request
over and over), so rows are grouped by content *and* time chunk.  Each row is also
copied into the next chunk when it lies within ``within`` of that chunk's start, so
every row sees all rows that can make it a retry without sorting a whole content
group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import timeutil as tu
from eventide.operators.events import one_per_event

CONTENT = ["event_type", "user_id", "session_id", "page", "value", "properties", "ip_address", "user_agent"]


def drop_retries(ev: DataFrame, within: str = "5s", chunk: str = "1h", content=CONTENT) -> DataFrame:
    """The event log with one row per ``event_id`` and retried inserts removed.

    Each row is emitted for its own chunk and, when it lies within ``within`` of the
    next chunk's start, once more as context for that chunk.  One shuffle by
    (content hash, chunk) then serves both the removal of copies and the window."""
    W = tu.micros(tu.period(within))
    H = tu.micros(tu.period(chunk))
    cols = ev.columns
    u = F.unix_micros("time")
    c0 = F.floor(u / F.lit(H))
    near_next = (c0 + 1) * F.lit(H) - u <= F.lit(W)
    own = F.struct(c0.alias("c"), F.lit(True).alias("own"))
    ctx = F.struct((c0 + 1).alias("c"), F.lit(False).alias("own"))
    targets = F.when(near_next, F.array(own, ctx)).otherwise(F.array(own))
    rows = (ev.select(*cols, F.xxhash64(*[F.col(c) for c in content]).alias("_h"), u.alias("_u"),
                      F.explode(targets).alias("_t"))
              .select(*cols, "_h", "_u", F.col("_t.c").alias("_c"), F.col("_t.own").alias("_own")))
    rows = one_per_event(rows.repartition("_h", "_c"))
    w = Window.partitionBy("_h", "_c", *content).orderBy("_u").rangeBetween(-W, 0)
    kept = (rows.withColumn("_first", F.min("event_id").over(w))
                .filter(F.col("_own") & (F.col("_first") >= F.col("event_id"))))
    return kept.select(*cols)
