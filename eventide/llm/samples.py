"""Bounded samples of documents, and models fitted on them."""

from __future__ import annotations

from collections.abc import Callable
from pickle import dumps, loads
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are left out of training samples (never out of scoring), which bounds what is collected.
TRAIN_CHARS = 20_000
Model = TypeVar("Model")


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """``fit(sample)``, run as one task, so that only the model comes to the driver.  The sample must be bounded."""
    schema = sample.limit(0).toArrow().schema

    def run(batches):
        yield pa.RecordBatch.from_arrays([pa.array([dumps(fit(pa.Table.from_batches(list(batches), schema).combine_chunks()))], pa.binary())], ["model"])

    found = sample.coalesce(1).mapInArrow(run, "model binary").first()
    return loads(found[0]) if found else fit(schema.empty_table())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int, columns: list[str]) -> DataFrame:
    """At most ``per_value`` documents for each of the two values of a 0/1 ``label``, with ``columns``.

    The rows are those with the smallest hash of their ``doc_id``, so reruns take the same ones.
    Only ids are ranked; texts are read once for the chosen ids."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value)
        chosen = part if chosen is None else chosen.union(part)
    chosen = chosen.groupBy("doc_id").agg(F.max("label").alias("label"))
    rows = docs.select("doc_id", *columns).where(F.length("text") <= TRAIN_CHARS)
    return rows.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select(*columns, "label")


def hashed_sample(docs: DataFrame, rows: int, columns: list[str], without: DataFrame | None = None) -> DataFrame:
    """At most about ``rows`` of ``docs`` (those with the smallest hash of their ``doc_id``), with ``columns``.

    Rows whose ``doc_id`` is in ``without`` are left out.  Only ids are compared and ranked; texts are read for the chosen ids."""
    docs = docs.where(F.col("doc_id").isNotNull() & (F.length("text") <= TRAIN_CHARS))
    ids = docs.select("doc_id")
    if without is not None:
        ids = ids.join(without.select("doc_id"), "doc_id", "left_anti")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    return docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select(*columns).limit(rows)
