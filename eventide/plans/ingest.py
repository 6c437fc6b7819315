"""Ingest jobs over the request log.

Each job validates its route's requests, writes accepted rows to their table
(partitioned by UTC date), writes rejected requests with their reason to a
quarantine table, and returns its result read back from storage.  The jobs of a single
route append: given the ``root`` of an earlier run they add what is new in the log.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import ingest as ig
from eventide.session import concurrently, run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src

EVENT_OUT = ["request_id", "time", "event_type", "user_id", "session_id", "page", "value", "properties",
             "ip_address", "user_agent"]
QUARANTINE = ["request_id", "route", "received_at", "ip_address", "user_agent", "body", "reason"]


def _quarantine(requests: DataFrame, checked: DataFrame, path: str) -> None:
    bad = checked.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    q = requests.join(bad, "request_id").select(*QUARANTINE)
    st.write_partitioned(q, path, "received_at")


def stored(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """One table of all finished loads at ``root``."""
    if not st.list_names(spark, root, "load="):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/load=*/table={table}").select(*schema.names)


def append(requests: DataFrame, root: str, check: Callable[[DataFrame], DataFrame], accepted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the requests that no earlier load holds to the tables at ``root``; return the whole table of accepted rows.

    ``check`` gives each request's fields and ``reason`` (NULL when accepted), ``accepted`` the rows to store.  A load
    writes ``events`` and ``quarantine`` by date, ``stored`` (rows per accepted request) and ``checked`` (the requests it
    dealt with), then shows all of them by one rename.  So earlier rows stay, a stopped load leaves nothing to be read, and
    a repeated one adds nothing."""
    spark = requests.sparkSession
    known = stored(spark, root, "checked", T.StructType([T.StructField("request_id", T.LongType())]))
    loads = st.list_names(spark, root, "load=")
    new = requests.join(known, "request_id", "left_anti") if loads else requests
    staged = f"{root}/_{uuid.uuid4().hex}"
    check(new).write.parquet(f"{staged}/table=checked")
    fixed = spark.read.parquet(f"{staged}/table=checked")
    rows = accepted(fixed.filter(F.col("reason").isNull()))
    if not fixed.isEmpty():
        concurrently(lambda: st.write_partitioned(rows, f"{staged}/table=events"),
                     lambda: rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_stored")).write.parquet(f"{staged}/table=stored"),
                     lambda: _quarantine(new, fixed, f"{staged}/table=quarantine"))
        if not st.publish(spark, staged, f"{root}/load={len(loads):08d}"):
            raise RuntimeError("another load finished meanwhile; run this one again")
    return stored(spark, root, "events", rows.schema)


def _ingest(spark: SparkSession, base: str, route: str, root: str | None, check, accepted) -> DataFrame:
    use_utc(spark)
    requests = src.requests(spark, base).filter(F.col("route") == route)
    return append(requests, root or run_folder(spark, "ingest"), check, accepted)


def ingest_single_events(spark, base, root=None):
    """Accepted single-event requests as event rows; rejected ones quarantined."""
    return _ingest(spark, base, ig.ROUTE_EVENT, root, ig.single_events, lambda good: good.select(*EVENT_OUT))


def ingest_event_batches(spark, base, root=None):
    """Items of fully valid batch requests as event rows; the rest quarantined."""
    return _ingest(spark, base, ig.ROUTE_BATCH, root, ig.event_batches, lambda good: ig.batch_items(good).select(*ig.STORED))


METRIC_OUT = ["request_id", "time", "metric_name", "metric_value", "tags", "dimensions"]


def ingest_metric_samples(spark, base, root=None):
    """Accepted metric requests as metric samples; the rest quarantined."""
    return _ingest(spark, base, ig.ROUTE_METRIC, root, ig.metric_requests, lambda good: good.select(*METRIC_OUT))


LENIENT_OUT = ["request_id", "time", "event_type", "user_id", "value"]


def ingest_lenient_events(spark, base, root=None):
    """Demo-route events stored with defaults; only non-object bodies are quarantined."""
    return _ingest(spark, base, ig.ROUTE_LENIENT, root, ig.lenient_events, lambda good: good.select(*LENIENT_OUT))


def register_alert_rules(spark, base):
    """The rule table with accepted rule-creation requests appended."""
    use_utc(spark)
    root = run_folder(spark, "register_rules")
    req = src.requests(spark, base).filter(F.col("route") == ig.ROUTE_RULE)
    checked = ig.rule_requests(req)
    rules = ig.register_rules(src.rules(spark, base), checked)
    rules.write.parquet(f"{root}/alert_rules")
    _quarantine(req, checked, f"{root}/quarantine")
    return spark.read.schema(src.RULES).parquet(f"{root}/alert_rules")


STATUS_OUT = ["request_id", "route", "status", "rows_written", "reason"]


def ingest_all(spark: SparkSession, requests: DataFrame, rules: DataFrame, root: str) -> DataFrame:
    """Route every request, write events, metrics, rules and the quarantine, and
    return the per-request status table (as stored under ``root``).

    Requests are parsed and validated once; that result, parsed bodies included, is
    written first and every stored table is derived from it, so no body is parsed
    or checked twice and each output starts from a fixed, restartable point."""
    ig.validate_requests(requests).write.mode("overwrite").parquet(f"{root}/validated")
    val = spark.read.parquet(f"{root}/validated")
    acc = val.filter(F.col("status") == "accepted")
    rows = ig.stored_rows(acc)
    new_rules = rows["rules"].withColumn("reason", F.lit(None).cast("string"))
    q = val.filter(F.col("status") == "rejected").select(*QUARANTINE)
    concurrently(
        lambda: st.write_partitioned(rows["events"], f"{root}/events"),
        lambda: st.write_partitioned(rows["metrics"], f"{root}/metrics"),
        lambda: st.write_partitioned(rows["lenient_events"], f"{root}/lenient_events"),
        lambda: ig.register_rules(rules, new_rules).write.mode("overwrite").parquet(f"{root}/alert_rules"),
        lambda: st.write_partitioned(q, f"{root}/quarantine", "received_at"),
    )
    return val.drop("v", "user_agent", "body")


def ingest_all_routes(spark, base):
    """Per-request status of the whole ingest front over the request log."""
    use_utc(spark)
    root = run_folder(spark, "ingest_all")
    status = ingest_all(spark, src.requests(spark, base), src.rules(spark, base), root)
    return status.select(*STATUS_OUT)


def ingest_reject_report(spark, base):
    """Accepted and rejected requests and stored rows per route and day."""
    use_utc(spark)
    return ig.reject_report(ig.request_status(src.requests(spark, base)))
