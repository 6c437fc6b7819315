"""Explicit schemas and readers for the stored tables.

Every table is read with its declared schema (no inference), so a scan reads only the
columns a query uses and filters on ``time`` reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEC = T.DecimalType(28, 9)

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("value", DEC),
    T.StructField("ip_address", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("body", T.StringType()),
])

PAGE_VIEWS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("metadata", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", DEC),
    T.StructField("tags", T.StringType()),
    T.StructField("dimensions", T.StringType()),
])

RULES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("threshold", DEC),
    T.StructField("window_minutes", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("last_triggered", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

ALERT_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("alert_id", T.LongType()),
    T.StructField("triggered_at", T.TimestampType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("resolved_at", T.TimestampType()),
])

SCHEMAS = {
    "tracked_events": EVENTS,
    "ingest_requests": REQUESTS,
    "page_views": PAGE_VIEWS,
    "metric_samples": METRICS,
    "alert_rules": RULES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracked_events")


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ingest_requests")


def page_views(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_views")


def metrics(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_samples")


def rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_rules")


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: files already present and any added later
    under ``<base>/<name>*.parquet`` (a folder of part files or a single file)."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", base.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base.rstrip('/')}/{name}*.parquet")
