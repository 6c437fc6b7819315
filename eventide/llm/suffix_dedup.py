"""Removing every byte string of 50 bytes that an earlier document has, by longest previous factors.

In the sorted order of all suffixes, the longest earlier match of a suffix is at its previous or next
neighbour from a smaller document.  Matches of less than 50 bytes do not count, so suffixes are
compared by 50 bytes, and among equal ones the previous smaller document comes first.

Sorting the suffixes of a whole corpus would move many times its size.  Instead, every window of 50 bytes
picks one anchor: its 24-byte string with the smallest hash.  Equal windows pick equal anchors, so
only suffixes around anchors that several documents share can match.

1. Per anchor, the bytes of all windows that picked it form its context.  A context that an earlier document
   has as a whole is settled by its hash.
2. Contexts that share the anchor but differ elsewhere are the edges of repeated passages.  Only their
   suffixes are sorted and compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.spans import remove_spans, with_version
from eventide.llm.staging import settled
from eventide.llm.texts import BASE_INVERSE, Texts, mix, powers, slices, span_hashes

LENGTH, ANCHOR = 50, 24
SLICE = 4 << 20
#: Bytes whose anchors are found at once; longer texts are cut into parts that overlap by less than a window.
PART = 1 << 20
#: Bits that hold a place within a slice; the rest of 64 order the anchors of a window.
PLACE_BITS = 26
FIELDS = [("part", "<u4"), ("anchor", "<u4"), ("context", "<u8"), ("id", "<i8"), ("version", "<i8"), ("start", "<u4"), ("more", "u1")]


def anchors(texts: Texts) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: the text, the first window's start, how many more windows follow,
    a hash of the anchor, and one of all bytes in the windows."""
    n = len(texts.data) - ANCHOR + 1
    if n < LENGTH - ANCHOR + 1:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = texts.prefix_sums()
    value = (sums[ANCHOR:] - sums[:-ANCHOR]) * powers(BASE_INVERSE, n) * np.uint64(0x9FB21C651E98DF25)
    bits = np.uint64(max(PLACE_BITS, int(n).bit_length()))
    least = ((value >> bits) << bits) | np.arange(n, dtype=np.uint64)
    reach = 1
    while 2 * reach <= LENGTH - ANCHOR + 1:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = LENGTH - ANCHOR + 1 - reach
    least = np.minimum(least[: len(least) - rest], least[rest:])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    size = np.diff(texts.offsets)
    first, count = texts.offsets[:-1], np.maximum(size - LENGTH + 1, 0)
    inside = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())  # windows within one text
    row, place = np.repeat(np.arange(len(texts)), count), place[inside]
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1]))[: len(place)])
    last = np.append(new[1:], len(place)) - 1
    start, end = inside[new], inside[last] + LENGTH
    context = mix(span_hashes(sums, start, end) + (place[new] - start).astype(np.uint64))
    return row[new], start - first[row[new]], last - new, mix(value[place[new]]), context


def all_anchors(texts: Texts) -> tuple[np.ndarray, ...]:
    """``anchors`` of any number of texts of any length, part by part to bound memory."""
    found, row = [anchors(texts.part(0, 0))], 0
    while row < len(texts):
        begin = texts.offsets[row]
        stop = max(row + 1, int(np.searchsorted(texts.offsets, begin + PART, side="right")) - 1)
        size = int(texts.offsets[stop] - begin)
        for at in range(0, size, PART) if stop == row + 1 else (0,):
            part = texts.part(row, stop) if size <= PART else texts.part(row, stop).cut(at, at + PART + LENGTH - 1)
            of, start, *rest = anchors(part)
            found.append((of + row, start + at, *rest))
        row = stop
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _packed(docs: DataFrame, parts: int) -> DataFrame:
    """Anchors of all documents, in one binary value for each part of the anchor hashes and slice of documents.

    Of equal contexts in a slice only that of the smallest id is looked up for all (``known`` tells the others).  Those
    need nothing from other slices, so ``deal`` spreads them evenly, however many documents share an anchor."""

    def run(batches):
        number = TaskContext.get().partitionId() * 7_919
        for batch, texts in slices(batches, "text", SLICE):
            row, start, more, anchor, context = all_anchors(texts)
            if not len(row):
                continue
            table = np.zeros(len(row), FIELDS)
            table["part"], table["anchor"] = anchor % np.uint64(parts), anchor >> np.uint64(32)
            table["context"], table["start"], table["more"] = context >> np.uint64(16), start, more
            table["id"] = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
            table["version"] = batch.column("version").to_numpy()[row]
            order = np.lexsort((table["id"], table["context"], table["part"]))
            table = table[order]
            new = np.append(True, (table["context"][1:] != table["context"][:-1]) | (table["part"][1:] != table["part"][:-1]))
            known = table["id"] > table["id"][np.flatnonzero(new)][np.cumsum(new) - 1]
            for flag in (False, True):
                own = table[known == flag]
                if not len(own):
                    continue
                number += 1
                bounds = np.append(np.flatnonzero(np.append(True, own["part"][1:] != own["part"][:-1])[: len(own)]), len(own))
                # byte by byte of all rows: equal high bytes stand together and compress well
                data = own.view(np.uint8).reshape(len(own), -1)[:, 4:]
                part = own["part"][bounds[:-1]].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((part + number) % parts if flag else part, pa.int32()), pa.array(part), pa.array([flag] * (len(bounds) - 1), pa.bool_()),
                     pa.array([data[a:b].T.tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["deal", "part", "known", "rows"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", "version").mapInArrow(run, "deal int, part int, known boolean, rows binary")


def _matched(packed: DataFrame) -> DataFrame:
    """Contexts that earlier documents have (``anchor`` null), and those to compare with others of their anchor:
    ``id``, ``version``, ``start``, ``size``, ``anchor``."""

    def run(batches):
        tables = {False: [], True: []}
        for batch in batches:
            for part, known, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                width = np.dtype(FIELDS).itemsize - 4
                table = np.empty((len(rows) // width, width + 4), np.uint8)
                table[:, 4:] = np.frombuffer(rows, np.uint8).reshape(width, -1).T
                table = table.reshape(-1).view(FIELDS)
                table["part"] = part
                tables[known].append(table)
        for table in tables.pop(True):
            yield _spans(table, None)
        if not tables[False]:
            return
        table = np.concatenate(tables.pop(False))
        anchor = (table["part"].astype(np.int64) << 32) | table["anchor"]
        order = np.lexsort((table["id"], table["context"], anchor))
        table, anchor = table[order], anchor[order]
        group = np.append(True, anchor[1:] != anchor[:-1])
        new = group | np.append(True, table["context"][1:] != table["context"][:-1])
        first = table["id"][np.flatnonzero(new)][np.cumsum(new) - 1]
        covered = table["id"] > first
        yield _spans(table[covered], None)
        begins, of = np.flatnonzero(group), np.cumsum(group) - 1
        several = (np.minimum.reduceat(table["id"], begins) < np.maximum.reduceat(table["id"], begins)) & (np.add.reduceat(new, begins, dtype=np.int64) > 1)
        compare = several[of] & ~covered
        yield _spans(table[compare], anchor[compare])

    return packed.repartition("deal").select("part", "known", "rows").mapInArrow(run, "id long, version long, start long, size int, anchor long")


def _spans(table: np.ndarray, anchor: np.ndarray | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(table["id"]), pa.array(table["version"]), pa.array(table["start"].astype(np.int64)), pa.array(table["more"].astype(np.int32) + LENGTH),
         pa.nulls(len(table), pa.int64()) if anchor is None else pa.array(anchor)], ["id", "version", "start", "size", "anchor"])


def _contexts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted spans: ``anchor``, ``id``, ``version``, ``start`` and ``data``."""
    listed = wanted.groupBy("id", "version").agg(F.collect_list(F.struct("start", "size", "anchor")).alias("spans"))

    def run(batches):
        for batch, texts in slices(batches, "text"):
            spans = batch.column("spans")
            per_text = np.diff(spans.offsets.to_numpy())
            fields = spans.flatten().flatten()
            start, size, anchor = (f.to_numpy(zero_copy_only=False) for f in fields)
            row = np.repeat(np.arange(len(texts)), per_text)
            begin, data = texts.offsets[row] + start, texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)), pa.array(start),
                 pa.array([data[a: a + n] for a, n in zip(begin.tolist(), size.tolist(), strict=True)], pa.binary())], ["anchor", "id", "version", "start", "data"])

    return (docs.select(F.col("doc_id").cast("long").alias("id"), "version", "text").join(listed, ["id", "version"])
            .mapInArrow(run, "anchor long, id long, version long, start long, data binary"))


def previous_factors(starts: np.ndarray, ids: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Whether the suffix of ``data`` at each start has its first 50 bytes in common with one of a smaller id."""
    suffix = np.ones((len(starts), LENGTH + 1), np.uint8)  # a last byte of one keeps closing zero bytes apart
    suffix[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts]
    suffix = suffix.view(f"S{LENGTH + 1}")[:, 0]
    by_id = np.argsort(ids, kind="stable")
    order = by_id[np.argsort(suffix[by_id], kind="stable")]
    longer = np.append(False, suffix[order][1:] == suffix[order][:-1])  # common prefix with the one before
    run = np.maximum.accumulate(np.where(longer, 0, np.arange(len(order))))
    found = np.zeros(len(starts), bool)
    found[order] = ids[order[run]] < ids[order]
    return found


def _edges(contexts: DataFrame) -> DataFrame:
    """Windows within the contexts that an earlier document has: ``id``, ``version``, ``start``, ``size``."""

    def run(batches):
        table = pa.Table.from_batches(list(batches), pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("version", pa.int64()), ("start", pa.int64()), ("data", pa.binary())]))
        anchor = table["anchor"].to_numpy()
        order, begin = np.argsort(anchor, kind="stable"), 0
        bounds = np.append(np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0)[: len(order)]), len(order))
        while begin < len(bounds) - 1:  # whole anchors, about 20,000 contexts at a time
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + 20_000, side="right")) - 1)
            part = table.take(pa.array(order[bounds[begin]: bounds[end]]))
            begin = end
            texts = part["data"].to_pylist()
            size = np.array([len(t) for t in texts], np.int64)
            count = size - LENGTH + 1
            row = np.repeat(np.arange(len(texts)), count)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            ids, version, start = (part[c].to_numpy() for c in ("id", "version", "start"))
            found = previous_factors((np.cumsum(size) - size)[row] + within, ids[row], np.frombuffer(b"".join(texts), np.uint8))
            yield pa.RecordBatch.from_arrays([pa.array(ids[row[found]]), pa.array(version[row[found]]), pa.array((start[row] + within)[found]), pa.array(np.full(found.sum(), LENGTH, np.int32))], ["id", "version", "start", "size"])

    return contexts.repartition("anchor").mapInArrow(run, "id long, version long, start long, size int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (``id``, ``version``, ``start``, ``size`` in bytes) that make up all bytes to remove; they may overlap."""
    parts = max(1_024, 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    matched = settled(_matched(_packed(docs, parts)))
    edges = settled(_edges(_contexts(docs, matched.where("anchor is not null"))))
    return matched.where("anchor is null").select("id", "version", "start", "size").union(edges)


def dedupe(docs: DataFrame) -> DataFrame:
    """Texts without any byte that lies in a 50-byte string which also starts in a document with a smaller id.

    See ``remove_spans`` for the columns.  Ids must be integers.  Rows that share an id count as one document;
    rows without an id keep their whole text and take nothing from others.  Strings are judged on the texts as
    given, not on what is left of them."""
    docs = with_version(docs)
    return remove_spans(docs, repeated_spans(docs))
