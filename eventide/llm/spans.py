"""Removing byte spans from documents."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import slices


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same bytes as spans that neither overlap nor touch, by start."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def with_version(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``version``, which tells apart the texts that share an id.

    It is a hash of the text, or zero everywhere when no id has several texts: zeros take no room in shuffles."""
    texts = docs.select("doc_id", F.col("text").cast("string"))
    own = F.xxhash64("text")
    several = texts.where("doc_id is not null").groupBy("doc_id").agg(F.min(own).alias("least"), F.max(own).alias("most")).where("least < most")
    return texts.withColumn("version", F.lit(0).cast("long") if several.isEmpty() else own)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without the bytes in ``spans`` (``id``, ``version``, ``start``, ``size``), and what was done
    to it: ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256``.

    ``docs`` come from ``with_version``.  One row for each of them; null texts count as empty.  Characters cut in two
    are left out of ``text``, but not of the digest."""
    packed = spans.where("id is not null").withColumnRenamed("version", "of").groupBy("id", "of").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    joined = docs.join(packed, (F.col("doc_id") == F.col("id")) & (F.col("version") == F.col("of")), "left").drop("id", "of", "version")

    def run(batches):
        for batch, texts in slices(batches, "text"):
            kept, counts = [], []
            for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
                data, starts = texts.data[a:b], batch.column("starts")[i].values
                if starts is not None:
                    begins = starts.to_numpy()
                    begins, ends = merged(begins, begins + batch.column("sizes")[i].values.to_numpy())
                    inside = np.zeros(len(data) + 1, np.int8)
                    inside[begins] += 1
                    inside[ends] -= 1
                    data = data[np.cumsum(inside[:-1]) == 0]
                    counts.append((b - a, b - a - len(data), len(begins)))
                else:
                    counts.append((b - a, 0, 0))
                kept.append(data.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True)),
                 pa.array([sha256(k).hexdigest() for k in kept], pa.string())], ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
