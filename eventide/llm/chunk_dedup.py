"""Removing passages that occur earlier in the corpus, by content-defined chunks.

A gear hash rolls over the last 32 bytes; where it ends in zeros, a chunk ends.  Cuts follow the
content, so text inserted before a passage does not shift its chunks.  Of all documents with
some chunk, the one with the smallest id keeps it.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.spans import remove_spans, with_version
from eventide.llm.staging import settled
from eventide.llm.texts import Texts, slices

#: Bytes of the shortest and longest chunk; between them one place in ``CUT_EVERY`` ends a chunk.
SHORTEST, LONGEST, CUT_EVERY = 32, 1_024, 16
GEAR = np.random.RandomState(11).randint(0, 1 << 32, 256, dtype=np.uint32)


def cuts(texts: Texts) -> list[np.ndarray]:
    """For each text the places where chunks end, from its own start; the last is the text's end."""
    rolling = GEAR[texts.data]
    for step in (1, 2, 4, 8, 16):  # doubles the bytes that each hash covers
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    wanted = (rolling >> np.uint32(20)) % np.uint32(CUT_EVERY) == 0
    wanted[:-1] &= (texts.data[1:] & 0xC0) != 0x80  # never within a character
    places = np.flatnonzero(wanted) + 1
    at = np.searchsorted(places, texts.offsets, side="right")
    out = []
    for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
        last, ends = a, []
        for place in places[np.searchsorted(places, a + 32): at[i + 1]].tolist():
            while place - last > LONGEST:
                last = _whole(texts.data, last + LONGEST)
                ends.append(last - a)
            if place - last >= SHORTEST and place < b:
                ends.append(place - a)
                last = place
        while b - last > LONGEST:
            last = _whole(texts.data, last + LONGEST)
            ends.append(last - a)
        if b > a:
            ends.append(b - a)
        out.append(np.array(ends, np.int64))
    return out


def _whole(data: np.ndarray, place: int) -> int:
    """The nearest place at or before this one that starts a character."""
    while data[place] & 0xC0 == 0x80:
        place -= 1
    return place


def chunks(docs: DataFrame) -> DataFrame:
    """Every chunk of every text: ``id``, ``version``, ``start`` and ``size`` in bytes, and ``digest``."""

    def run(batches):
        for batch, texts in slices(batches, "text"):
            ends = cuts(texts)
            data, digests = texts.data.tobytes(), []
            for a, own in zip(texts.offsets[:-1].tolist(), ends, strict=True):
                begin = a
                for end in own.tolist():
                    digests.append(blake2b(data[begin: a + end], digest_size=16).digest())
                    begin = a + end
            stop = np.concatenate(ends)
            start = np.concatenate([np.append(0, e[:-1])[: len(e)] for e in ends])
            row = np.repeat(np.arange(len(texts)), [len(e) for e in ends])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), batch.column("version").take(pa.array(row)), pa.array(start), pa.array((stop - start).astype(np.int32)), pa.array(digests, pa.binary())],
                                             ["id", "version", "start", "size", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").mapInArrow(run, f"id {kind}, version long, start long, size int, digest binary")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``id``, ``version``, ``start`` and ``size`` of every chunk that a document with a smaller id has as well."""
    every = chunks(docs)
    # a table of its own, so that Spark can split the rows of a chunk that many documents have
    first = settled(every.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").select("digest", "first_id"))
    return every.join(first, "digest").where("id > first_id").select("id", "version", "start", "size")


def dedupe(docs: DataFrame) -> DataFrame:
    """Texts without the chunks that earlier documents have; see ``remove_spans`` for the columns.

    Repetition within one document stays.  Rows that share an id count as one document, and rows without an id
    keep their whole text."""
    docs = with_version(docs)
    return remove_spans(docs, repeated_chunks(docs))
