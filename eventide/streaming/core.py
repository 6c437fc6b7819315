"""Plumbing shared by the streaming jobs: sources, run-to-end helpers and the
changelog sink behind every continuously updated table.

An update-mode aggregation emits, per micro-batch, the rows whose value changed.
``changelog_sink`` writes each micro-batch under its own ``batch_id`` folder and
replaces that folder if the batch is replayed after a failure, so the log is
exactly-once without a transactional table format.  ``latest`` reads the current
table: per key, the row of the highest batch.

``store_new`` keeps the events themselves, each once.  Views built on that table have
no lateness limit: whatever an event's time, it is stored and counted.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.sources import store as st

BATCH_COL = "batch_id"


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each micro-batch as ``<path>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")

    return write


def stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table kept by ``store_new``, with ``batch_id`` and ``date``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType()),
                                           T.StructField(st.DATE_COL, T.DateType())])).parquet(path)


def store_new(path: str, then: Callable[[DataFrame, DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that adds the events of a micro-batch to the table at ``path``, each once.

    Copies of an event share its id and time, so only the dates of the batch are searched
    for events stored before.  Rows lie under their ``batch_id`` and date; a replayed
    batch replaces its own rows.  ``then(table, new, batch_id)`` runs after the write, with
    the table as of this batch and the rows that the batch added."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, schema = batch.sparkSession, batch.schema
        new = st.with_date(batch.dropDuplicates(["event_id", "time"]))
        if st.exists(spark, path):
            dates = [r[0] for r in batch.select(F.to_date("time")).distinct().collect()]
            earlier = stored(spark, path, schema).filter((F.col(BATCH_COL) < batch_id) & F.col(st.DATE_COL).isin(dates))
            new = new.join(earlier.select("event_id", "time"), ["event_id", "time"], "left_anti")
        (new.select(*schema.names, st.DATE_COL).write.mode("overwrite").partitionBy(st.DATE_COL)
            .parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"))
        if then:
            table = stored(spark, path, schema).filter(F.col(BATCH_COL) <= batch_id)
            then(table, table.filter(F.col(BATCH_COL) == batch_id), batch_id)

    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """Current rows of a changelog: for each key, the row written by the latest batch."""
    r = spark.read
    if schema is not None:
        r = r.schema(T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())]))
    return latest_rows(r.parquet(path), keys)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run(writer: DataStreamWriter, checkpoint: str, until_done: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint.

    ``until_done`` processes everything available now and stops (catch-up or batch
    replay); otherwise the query keeps running with the given trigger interval."""
    w = writer.option("checkpointLocation", checkpoint)
    if until_done:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    q = w.start()
    if until_done:
        q.awaitTermination()
    return q


def to_changelog(df: DataFrame, path: str, checkpoint: str, mode: str = "update", until_done: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Run an aggregation stream into a changelog table at ``path``."""
    return run(df.writeStream.outputMode(mode).foreachBatch(changelog_sink(path)), checkpoint, until_done,
               processing_time)
