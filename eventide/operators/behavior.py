"""User behaviour over the event log: sessions, funnels, active users, retention and
page transitions.

Per-user or per-session ordering is where skew hurts most: one monitoring user may
own a tenth of all events.  The ordered computations here therefore never sort a
whole key in one task.  They sort each key within fixed time chunks and then stitch
chunk boundaries together on a per-chunk summary, which is small (one row per key and
chunk) however many events a key has.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import timeutil as tu
from eventide.operators.events import one_per_event

CHUNK = "1h"


def sessionize(ev: DataFrame, gap: str = "30m", key: str = "user_id", chunk: str = CHUNK) -> DataFrame:
    """Split each key's events into sessions broken by more than ``gap`` of inactivity
    (exactly ``gap`` apart stays in the session).

    Returns key, session_start, session_end, events and pages (distinct non-NULL pages).

    1. Within each (key, time chunk) events are sorted and cut into sub-sessions;
       each sub-session keeps its first and last time, its events and its set of
       pages (bounded: a sub-session lies inside one chunk).
    2. Sub-sessions of a key (a few per chunk) are sorted and merged when the gap
       between one's end and the next one's start is at most ``gap``.
    3. Sessions are aggregated from their sub-sessions; the page sets are exploded
       and counted distinct.  The rows stay partitioned by key from step 2 on, so
       steps 2 and 3 add no shuffle beyond the one by key.
    """
    g = tu.micros(tu.period(gap))
    df = (ev.select("event_id", "time", key, "page").filter(F.col(key).isNotNull())
            .withColumn("chunk", tu.bucket(chunk)))
    # One shuffle by (key, chunk) serves both the de-duplication and the window.
    df = one_per_event(df.repartition(key, "chunk"))
    w1 = Window.partitionBy(key, "chunk").orderBy("time", "event_id")
    prev = F.lag("time").over(w1)
    new = F.when(prev.isNull() | ((F.unix_micros("time") - F.unix_micros(prev)) > g), 1).otherwise(0)
    df = df.withColumn("is_new", new).withColumn(
        "sub", F.sum("is_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    subs = df.groupBy(key, "chunk", "sub").agg(F.min("time").alias("s0"), F.max("time").alias("s1"),
                                               F.count(F.lit(1)).alias("n"), F.collect_set("page").alias("pages"))
    w2 = Window.partitionBy(key).orderBy("s0", "chunk", "sub")
    prev_end = F.lag("s1").over(w2)
    starts = F.when(prev_end.isNull() | ((F.unix_micros("s0") - F.unix_micros(prev_end)) > g), F.col("s0"))
    subs = subs.withColumn("start_mark", starts).withColumn(
        "session_start", F.max("start_mark").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    ex = subs.select(key, "session_start", "s1", "n", F.posexplode_outer("pages").alias("pos", "page"))
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return (ex.groupBy(key, "session_start")
              .agg(F.max("s1").alias("session_end"), F.sum(F.when(first_row, F.col("n"))).cast("bigint").alias("events"),
                   F.count_distinct("page").alias("pages")))


def page_transitions(ev: DataFrame, key: str = "session_id", chunk: str = CHUNK) -> DataFrame:
    """Counts of consecutive page pairs within each session (ordered by time, then
    event_id): transitions and distinct sessions per (from_page, to_page).

    Pairs inside a time chunk come from ``lag`` within the chunk; the pair that
    crosses into a chunk joins the last page of the key's previous non-empty chunk to
    the first page of this one, found on the per-chunk summary."""
    df = (ev.select("event_id", "time", key, "page")
            .filter(F.col(key).isNotNull() & F.col("page").isNotNull())
            .withColumn("chunk", tu.bucket(chunk)))
    # One shuffle by (key, chunk) serves both the de-duplication and the window.
    df = one_per_event(df.repartition(key, "chunk"))
    w1 = Window.partitionBy(key, "chunk").orderBy("time", "event_id")
    inner = (df.withColumn("from_page", F.lag("page").over(w1))
               .filter(F.col("from_page").isNotNull())
               .select(key, "from_page", F.col("page").alias("to_page")))
    order = F.struct("time", "event_id")
    ends = df.groupBy(key, "chunk").agg(F.min_by("page", order).alias("first_page"),
                                        F.max_by("page", order).alias("last_page"))
    w2 = Window.partitionBy(key).orderBy("chunk")
    cross = (ends.withColumn("from_page", F.lag("last_page").over(w2))
                 .filter(F.col("from_page").isNotNull())
                 .select(key, "from_page", F.col("first_page").alias("to_page")))
    pairs = inner.unionByName(cross)
    return pairs.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"),
                                                     F.count_distinct(key).alias("sessions"))


def funnel(ev: DataFrame, steps: Sequence[str] = ("page_view", "add_to_cart", "purchase"),
           within: str = "24h", key: str = "user_id") -> DataFrame:
    """Users reaching each step in strict time order, all within ``within`` of their
    first step-one event.

    Earliest times are minima, which copies of an event do not change, so no dedupe
    is needed.  Each step is a join of that step's events with one row per user."""
    wmic = tu.micros(tu.period(within))
    base = ev.select(key, "time", "event_type").filter(F.col(key).isNotNull() & F.col("event_type").isin(list(steps)))
    reached = base.filter(F.col("event_type") == steps[0]).groupBy(key).agg(F.min("time").alias("t0"))
    reached = reached.withColumn("t_1", F.col("t0"))
    counts = [F.count(F.lit(1)).alias("u1")]
    prev = "t_1"
    for i, step in enumerate(steps[1:], start=2):
        cur = f"t_{i}"
        hits = base.filter(F.col("event_type") == step).select(key, F.col("time").alias("t"))
        nxt = (reached.select(key, "t0", prev).filter(F.col(prev).isNotNull())
                      .join(hits, key)
                      .filter((F.col("t") > F.col(prev)) &
                              (F.unix_micros("t") <= F.unix_micros("t0") + F.lit(wmic)))
                      .groupBy(key).agg(F.min("t").alias(cur)))
        reached = reached.join(nxt, key, "left")
        counts.append(F.count(cur).alias(f"u{i}"))
        prev = cur
    row = reached.agg(*counts)
    stack = ", ".join(f"{i}, '{s}', u{i}" for i, s in enumerate(steps, start=1))
    return row.selectExpr(f"stack({len(steps)}, {stack}) as (step, name, users)").select(
        F.col("step").cast("int"), "name", F.col("users").cast("bigint"))


def active_users(ev: DataFrame, key: str = "user_id", spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Daily, weekly and monthly active users for every day from the first to the last
    day with an event (days without events included).

    Each (user, active day) row counts for the days up to its next active day (or the
    span, whichever is first); those intervals become +1 / -1 marks summed over a day
    table.  Only the per-user day list is ordered, and it is bounded by the calendar
    span, not by the number of events."""
    days = ev.select(key, F.to_date("time").alias("day"))
    ud = days.filter(F.col(key).isNotNull()).distinct()
    nxt = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    ud = ud.withColumn("next_day", nxt)
    bounds = days.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = bounds.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    names = {7: "wau", 30: "mau"}
    # One table of marks: +1 on each active day (also counted as dau), -1 where the
    # day stops counting for each span; summed per day in a single aggregation.
    starts = ud.select(F.col("day").alias("d"), F.lit(1).alias("a"), *[F.lit(1).alias(f"m{span}") for span in spans])
    marks = starts
    for span in spans:
        end = F.least(F.date_add("day", span), F.coalesce("next_day", F.date_add("day", span)))
        stop = ud.select(end.alias("d"), F.lit(0).alias("a"),
                         *[(F.lit(-1) if other == span else F.lit(0)).alias(f"m{other}") for other in spans])
        marks = marks.unionByName(stop)
    per_day = marks.groupBy("d").agg(F.sum("a").alias("dau"), *[F.sum(f"m{span}").alias(f"m{span}") for span in spans])
    out = spine.join(per_day.withColumnRenamed("d", "day"), "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    cols = [F.col("day"), F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau")]
    for span in spans:
        name = names.get(span, f"au{span}")
        cols.append(F.sum(F.coalesce(f"m{span}", F.lit(0))).over(w).cast("bigint").alias(name))
    return out.select(*cols)


def retention_cohorts(ev: DataFrame, key: str = "user_id") -> DataFrame:
    """Weekly retention: cohort = Monday-based week of a user's first event; for each
    later week offset, the share of the cohort active that week."""
    uw = (ev.select(key, F.to_date(F.date_trunc("week", "time")).alias("week"))
            .filter(F.col(key).isNotNull()).distinct())
    first = uw.groupBy(key).agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (uw.join(first, key)
             .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
             .agg(F.count(F.lit(1)).alias("active_users")))
    return (act.join(sizes, "cohort_week")
               .select("cohort_week", "week_offset", "cohort_size", "active_users",
                       (F.col("active_users") / F.col("cohort_size")).alias("retention")))


#: Pages of a session that one task pairs with all others of the session.
PAGES_AT_ONCE = 500


def related_pages(ev: DataFrame, k: int = 5, at_once: int = PAGES_AT_ONCE) -> DataFrame:
    """For each page the ``k`` others that share most sessions with it, relative to the sessions of either.

    Only the distinct pages of a session are paired, each pair once, and the pages of a long session are dealt to several
    tasks.  ``similarity`` is the number of shared sessions divided by that of sessions with at least one of both pages."""
    visits = ev.filter("session_id is not null and page is not null").select("session_id", "page").distinct()
    sizes = visits.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias("parts"))
    dealt = visits.join(sizes, "session_id")
    one = dealt.select("session_id", F.col("page").alias("a"), F.pmod(F.xxhash64("page"), "parts").cast("int").alias("part"))
    other = dealt.select("session_id", F.col("page").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    shared = one.join(other, ["session_id", "part"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    sessions = visits.groupBy("page").agg(F.count(F.lit(1)).alias("n"))
    known = (shared.join(sessions.select(F.col("page").alias("a"), F.col("n").alias("n_a")), "a")
                   .join(sessions.select(F.col("page").alias("b"), F.col("n").alias("n_b")), "b")
                   .select("a", "b", "shared", (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity")))
    both = known.select(F.col("a").alias("page"), F.col("b").alias("related_page"), F.col("shared").alias("shared_sessions"), "similarity")
    both = both.union(known.select("b", "a", "shared", "similarity"))
    best = Window.partitionBy("page").orderBy(F.desc("similarity"), "related_page")
    return both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("page", "rank", "related_page", "shared_sessions", "similarity")
