"""Alert notifications: what a sender delivers after each refresh.

A refresh evaluates the rules at the minutes since the refresh before it and adds one folder to the notification table,
by one rename at its end.  The stored notifications tell which alerts are open, and the folder names which refreshes have
run.  So a refresh that is repeated, or started again after a stop, delivers nothing twice and leaves nothing out.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import timeutil as tu
from eventide.operators import alerts as al
from eventide.plans.tables import AS_OF, HISTORY_START
from eventide.plans.reports import DENSE_ALERT_EVALUATION
from eventide.session import run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src

NOTIFICATIONS = T.StructType([
    T.StructField("alert_id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()), T.StructField("metric_value", T.DoubleType()),
    T.StructField("refreshed_at", T.TimestampType())])
_NAME = "refresh-%Y%m%dT%H%M%S"


def notifications(spark: SparkSession, root: str) -> DataFrame:
    """All notifications delivered so far."""
    if not st.list_names(spark, root, "refresh-"):
        return spark.createDataFrame([], NOTIFICATIONS)
    return spark.read.schema(NOTIFICATIONS).parquet(f"{root}/refresh-*")


def last_refresh(spark: SparkSession, root: str) -> datetime | None:
    names = st.list_names(spark, root, "refresh-")
    return datetime.strptime(names[-1], _NAME).replace(tzinfo=timezone.utc) if names else None


def refresh(rules: DataFrame, samples: DataFrame, root: str, due: list, since=HISTORY_START) -> bool:
    """Run the refreshes of the times ``due`` (whole minutes, ascending) that have not run yet.

    Each delivers the alerts triggered or resolved up to its time that no earlier one delivered; the first of all begins
    after ``since``.  Normally one time is due.  After a pause there are more, and one evaluation serves them all.
    Returns False, and does nothing, when all have run.  A rule that is new or was changed counts from here on; a
    disabled one sends nothing."""
    spark = rules.sparkSession
    last = last_refresh(spark, root)
    due = [t for t in map(tu.instant, due) if last is None or t > last]
    if not due:
        return False
    first = (last or tu.instant(since)) + timedelta(minutes=1)
    state = notifications(spark, root).groupBy("alert_id").agg(F.max_by("kind", "occurred_at").alias("kind"))
    sums = al.minute_sums(al.samples_in_reach(rules, samples, first, due[-1]))
    changes = al.state_changes(al.segments(rules, sums, first, due[-1]), state.filter("kind = 'triggered'"))
    names = rules.select(F.col("id").alias("alert_id"), "name")
    by = F.array_min(F.filter(F.array(*map(tu.ts, due)), lambda t: t >= F.col("occurred_at")))
    staged = f"{root}/_{uuid.uuid4().hex}"
    changes.join(names, "alert_id").withColumn("refreshed_at", by).select(*NOTIFICATIONS.names).write.parquet(staged)
    return st.publish(spark, staged, f"{root}/{due[-1].strftime(_NAME)}")


def alert_notifications(spark, base, first="2026-11-28T00:00:00", last=AS_OF):
    """All notifications of an hourly alert refresh over three days, made up for day by day."""
    use_utc(spark)
    root = run_folder(spark, "alert_notifications")
    first, last = tu.instant(first), tu.instant(last)
    hours = [first + timedelta(hours=k) for k in range(int((last - first) / timedelta(hours=1)) + 1)]
    for day in [hours[:1], *(hours[k:k + 24] for k in range(1, len(hours), 24))]:
        refresh(src.rules(spark, base), src.metrics(spark, base), root, day)
    return notifications(spark, root)


ALERT_NOTIFICATIONS_SQL = DENSE_ALERT_EVALUATION + """,
changes AS (SELECT rule_id, m0 AS m, 'triggered' AS kind FROM ep
            UNION ALL SELECT rule_id, m1 + 1, 'resolved' FROM ep, bounds WHERE m1 < t1),
timed AS (SELECT *, make_timestamp(m * 60000000) AS t FROM changes)
SELECT rule_id AS alert_id, a.name, kind, t AS occurred_at, f.mean AS metric_value,
       greatest(TIMESTAMP '2026-11-28 00:00:00', date_trunc('hour', t + INTERVAL 59 MINUTE)) AS refreshed_at
FROM timed JOIN f USING (rule_id, m) JOIN alert_rules a ON a.id = rule_id"""
