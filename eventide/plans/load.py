"""Loading the request log into the stored event, metric and rule tables, run after run.

Every run writes its rows under a folder name of its own, in each table by UTC date, and at last adds one row to the list
of finished runs.  Tables are read through that list.  So a reader sees a run in all tables at once or not at all, rows
stored before stay where they are, and what a stopped run left behind is never read.  The next run starts after the last
request of the finished ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import ingest as ig
from eventide.operators.events import one_per_event
from eventide.plans.streams import mark_retries, request_keys
from eventide.session import concurrently, run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src

#: Stored events; a lenient event's ``number`` can exceed the decimals of ``value``.
EVENTS = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("request_id", T.LongType()),
                       T.StructField("item_index", T.IntegerType()), *(f for f in src.EVENTS.fields if f.name != "event_id"),
                       T.StructField("number", T.DoubleType())])
METRICS = T.StructType([T.StructField("request_id", T.LongType()), *src.METRICS.fields])
ROLLUP = T.StructType([T.StructField("day", T.TimestampType()), T.StructField("event_type", T.StringType()),
                       T.StructField("event_count", T.LongType()), T.StructField("unique_users", T.LongType()),
                       T.StructField("unique_sessions", T.LongType()), T.StructField("avg_value", T.DoubleType())])
KEYS = T.StructType([T.StructField("content", T.StringType()), T.StructField("request_id", T.LongType()),
                     T.StructField("received_at", T.TimestampType())])
RUNS = "run string, last_request long"


def finished_runs(spark: SparkSession, root: str) -> list[tuple[str, int | None]]:
    """Names of the finished runs, oldest first, with the last request loaded by then."""
    if not st.exists(spark, f"{root}/runs"):
        return []
    return [(r.run, r.last_request) for r in spark.read.schema(RUNS).json(f"{root}/runs/*").orderBy("run").collect()]


def _read(spark: SparkSession, root: str, table: str, schema: T.StructType, runs: list[str]) -> DataFrame:
    fields = [T.StructField("run", T.StringType()), T.StructField(st.DATE_COL, T.DateType())]
    if not runs or not st.exists(spark, f"{root}/{table}"):
        return spark.createDataFrame([], T.StructType([*schema.fields, *fields]))
    return spark.read.schema(T.StructType([*schema.fields, *fields])).parquet(f"{root}/{table}").filter(F.col("run").isin(runs))


def _write(df: DataFrame, root: str, table: str, run: str, time_col: str = "time") -> None:
    """Add rows of one run; a name is used once, so nothing stored before is touched."""
    st.write_partitioned(df, f"{root}/{table}/run={run}", time_col, mode="append")


def _new_run(done: list[tuple[str, int | None]]) -> str:
    return f"{len(done):08d}-{uuid.uuid4().hex}"


def _finish(spark: SparkSession, root: str, run: str, last_request: int | None) -> None:
    """Make a run visible: its entry is written aside and put into place by one rename.

    Runs of one number exclude each other, so of two that load at the same time only one can finish."""
    staged = f"{root}/unfinished/{run}"
    spark.createDataFrame([(run, last_request)], RUNS).coalesce(1).write.json(staged)
    fs, target, jvm = st._fs(spark, f"{root}/runs/{run.split('-')[0]}")
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
        raise RuntimeError(f"run {run} was not recorded: another load finished meanwhile")


def rolled_up(events: DataFrame) -> DataFrame:
    """Per UTC day and event type: events, distinct users and sessions, and the mean value."""
    total = F.coalesce(F.sum("value").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("number"), F.lit(0.0))
    return events.groupBy(F.date_trunc("day", "time").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.try_divide(total, F.count("value") + F.count("number")).alias("avg_value"))


def _roll_up(spark: SparkSession, root: str, run: str, runs: list[str]) -> None:
    """Roll up anew, from all finished runs and this one, the days that this run has events for."""
    days = _read(spark, root, "events", EVENTS, [run]).select(st.DATE_COL).distinct()
    touched = [r[0] for r in days.collect()]  # one for each day of the log at most
    if touched:
        rows = _read(spark, root, "events", EVENTS, [*runs, run]).filter(F.col(st.DATE_COL).isin(touched))
        _write(rolled_up(rows), root, "rollup", run, "day")


def create_store(events: DataFrame, metrics: DataFrame, rules: DataFrame, root: str) -> None:
    """Start the stored tables at ``root`` with the rows given, one event for each ``event_id``."""
    spark = events.sparkSession
    if finished_runs(spark, root):
        return
    run = _new_run([])
    first = one_per_event(events).select(*[F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENTS.fields])
    concurrently(lambda: _write(first, root, "events", run),
                 lambda: _write(metrics.withColumn("request_id", F.lit(None).cast("long")).select(*METRICS.names), root, "metrics", run),
                 lambda: rules.write.parquet(f"{root}/alert_rules/run={run}"))
    _roll_up(spark, root, run, [])
    _finish(spark, root, run, None)


def load(requests: DataFrame, root: str) -> int:
    """Load all requests after the last one loaded, and return how many there were.

    Client retries (equal route, body and address within 60 seconds, of this run or an earlier one) add nothing, and
    rejected requests go to ``quarantine`` with their reason."""
    spark = requests.sparkSession
    done = finished_runs(spark, root)
    runs, last = [r for r, _ in done], max((n for _, n in done if n is not None), default=None)
    new = requests if last is None else requests.filter(F.col("request_id") > last)
    run = _new_run(done)
    work = f"{root}/unfinished/{run}-requests"
    checked = ig.validate_requests(new).drop("v")
    mark_retries(checked, f"{root}/accepted", F.col("run").isin(runs)).write.parquet(work)
    fixed = spark.read.parquet(work)
    top, count = fixed.agg(F.max("request_id"), F.count(F.lit(1))).first()
    if not count:
        return 0
    good = fixed.filter((F.col("status") == "accepted") & ~F.col("duplicate"))
    rows = ig.stored_rows(good.withColumn("v", ig.body_variant()))
    events = rows["events"].unionByName(rows["lenient_events"].withColumnRenamed("value", "number"), allowMissingColumns=True)
    events = events.withColumn("event_id", F.lit(None).cast("long")).select(*[F.col(f.name).cast(f.dataType) for f in EVENTS.fields])
    registered = ig.register_rules(alert_rules(spark, root), rows["rules"].withColumn("reason", F.lit(None).cast("string")))
    bad = fixed.filter(F.col("status") == "rejected").select("request_id", "route", "received_at", "ip_address", "user_agent", "body", "reason")
    concurrently(lambda: _write(events, root, "events", run),
                 lambda: _write(rows["metrics"].select(*METRICS.names), root, "metrics", run),
                 lambda: registered.write.parquet(f"{root}/alert_rules/run={run}"),
                 lambda: _write(bad, root, "quarantine", run, "received_at"),
                 lambda: _write(request_keys(good), root, "accepted", run, "received_at"))
    _roll_up(spark, root, run, runs)
    _finish(spark, root, run, top)
    return count


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "events", EVENTS, [r for r, _ in finished_runs(spark, root)]).select(*EVENTS.names)


def stored_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "metrics", METRICS, [r for r, _ in finished_runs(spark, root)]).select(*METRICS.names)


def alert_rules(spark: SparkSession, root: str) -> DataFrame:
    """All rules as of the last finished run, which stores the whole (small) table anew."""
    return spark.read.schema(src.RULES).parquet(f"{root}/alert_rules/run={finished_runs(spark, root)[-1][0]}")


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The rollup table: of each day, the rows of the last run that had events for it."""
    rows = _read(spark, root, "rollup", ROLLUP, [r for r, _ in finished_runs(spark, root)])
    latest = rows.withColumn("latest", F.max("run").over(Window.partitionBy("day")))
    return latest.filter("run = latest").select(*ROLLUP.names)


def nightly_load(spark, base):
    """Add the request log to the stored tables and return the daily rollup of all events."""
    use_utc(spark)
    root = run_folder(spark, "nightly_load")
    create_store(src.events(spark, base), src.metrics(spark, base), src.rules(spark, base), root)
    load(src.requests(spark, base), root)
    return daily_rollup(spark, root)
