"""Ranked search for many queries at once, over an index of bit-sliced Bloom signatures.

A block of documents has one bitmap for each slot of a hash table, with a bit for each document.  A term sets its
document's bit in two slots, so the bitmaps of both slots together overestimate the documents that hold the term, and never
miss one.  Further entries tell that a term occurs at least 2, 4 or 8 times.

To search, the bitmaps of a query's terms are added up with the terms' weights.  With a document's length, this gives an
upper bound of its score.  Only documents whose bound reaches the scores found so far are scored exactly; the rest provably
don't belong to the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.staging import LARGE_ROWS, settled
from eventide.llm.texts import WORD_BYTE, Texts, mix, slices, span_hashes

#: Occurrences that have entries of their own in the signatures.
LEVELS = (1, 2, 4, 8)
SLICE = 4 << 20
#: Bytes of text that are split into terms at once, which takes many times their memory.
TERM_BYTES = 512 << 10
#: Pairs of a term and a document that are looked up at once.
CELLS = 4 << 20
#: Slots for each entry of the fullest document of a block; blocks hold documents of similar size.
SLOTS_PER_ENTRY = 8
#: Queries that are searched in one pass over the index.
QUERIES = 1_000
#: Blocks that are searched first, to have scores that the documents of all others must reach.
FIRST_BLOCKS = 8


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text (as 64-bit hashes, text by text), their text and occurrences, and each text's length in terms.

    Texts are taken in parts of at most ``TERM_BYTES`` (a longer text comes alone), so memory follows the parts."""
    found, first = [], 0
    while first < len(texts) or not found:
        stop = max(first + 1, int(np.searchsorted(texts.offsets, texts.offsets[first] + TERM_BYTES, side="right")) - 1)
        stop = min(stop, len(texts))
        term, row, times, length = _terms(texts.part(first, stop))
        found.append((term, row + first, times, length))
        first = stop
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    low = texts.lower()
    starts, ends, length = low.words(WORD_BYTE)
    found, row = span_hashes(low.prefix_sums(), starts, ends), np.repeat(np.arange(len(texts)), length)
    order = np.argsort(found)
    order = order[np.argsort(row[order], kind="stable")]
    found = found[order]
    new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (row[1:] != row[:-1]))[: len(found)])
    return found[new], row[new], np.diff(np.append(new, len(found))), length


def _slots(term: np.ndarray, level: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    both = mix(term + np.uint64(level))
    return (both & np.uint64(slots - 1)).astype(np.int64), ((both >> np.uint64(32)) & np.uint64(slots - 1)).astype(np.int64)


def build(docs: DataFrame) -> DataFrame:
    """The index of ``docs``: one row for each numbered block of documents, with the numbers of its ``documents`` and
    ``words``, their ``ids`` and ``lengths`` in terms, ``slots`` and ``bitmaps``, and for exact scores the ``terms`` of each document (``ends`` tells where they end) and their ``times``.

    Ids must be integers.  Rows without an id or without terms are left out; rows that share an id are documents of
    their own.  It is written to the shared folder, and can serve any number of searches."""

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch, texts in slices(batches, "text", SLICE):
            term, row, times, length = terms(texts)
            entries = np.bincount(row, 1 + sum((times >= level).astype(int) for level in LEVELS[1:]), len(texts)).astype(np.int64)
            size = np.ceil(np.log2(np.maximum(entries, 16))).astype(np.int64)
            size += size & 1  # fewer kinds of blocks
            ids = batch.column("doc_id").to_numpy()
            for kind in np.unique(size[length > 0]):
                own = np.flatnonzero((size == kind) & (length > 0))
                column = np.full(len(texts), -1)
                column[own] = np.arange(len(own))
                mine = column[row] >= 0
                t, at, n = term[mine], column[row[mine]], times[mine]
                slots = SLOTS_PER_ENTRY << int(kind)
                bits = np.zeros((slots, -(-len(own) // 8) * 8), bool)
                for level in LEVELS:
                    often = n >= level
                    for slot in _slots(t[often], level, slots):
                        bits[slot, at[often]] = True
                values = [number, len(own), int(length[own].sum()), ids[own], length[own], slots, np.packbits(bits, axis=1), t, np.minimum(n, 0xFFFFFFFF).astype(np.uint32), np.searchsorted(at, np.arange(len(own)), side="right")]
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() if isinstance(v, np.ndarray) else v]) for v in values],
                                                 ["number", "documents", "words", "ids", "lengths", "slots", "bitmaps", "terms", "times", "ends"])
                number += 1

    filled = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return settled(filled.mapInArrow(run, "number long, documents long, words long, ids binary, lengths binary, slots long, bitmaps binary, terms binary, times binary, ends binary"), LARGE_ROWS)


def _query_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Queries in blocks: their ids, all terms of the block (sorted), and for each query and term of it their numbers."""
    items = items.select("item_id", F.col("text").cast("string")).where("item_id is not null")
    blocks = -(-items.count() // QUERIES)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow().combine_chunks()
        if not len(table):
            continue
        term, row, _, _ = terms(Texts(table["text"].combine_chunks()))
        ids, own = np.unique(np.array(table["item_id"].to_pylist()), return_inverse=True)
        every, place = np.unique(term, return_inverse=True)
        pairs = np.unique(np.stack([own[row], place], 1), axis=0)
        yield ids.tolist(), every, pairs[:, 0], pairs[:, 1]


def _corpus_counts(index: DataFrame, every: np.ndarray) -> np.ndarray:
    """How many documents hold each of the terms."""

    def run(batches):
        for batch in batches:
            for own in batch.column("terms"):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(every, own), len(every) - 1)
                found, count = np.unique(place[every[place] == own], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(count, pa.int64())], ["term", "n"])

    out = np.zeros(len(every), np.int64)
    if len(every):
        rows = index.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


class _Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(queries)]

    def add(self, query: int, score: np.ndarray, ids: np.ndarray) -> None:
        good = score >= self.least[query]
        score, ids = (np.concatenate(x) for x in zip(self.found[query], (score[good], ids[good]), strict=True))
        order = np.lexsort((ids, -score))[: self.k]
        self.found[query] = score[order], ids[order]
        if len(order) == self.k:
            self.least[query] = max(self.least[query], score[order[-1]])


def _search(index: DataFrame, every: np.ndarray, weight: np.ndarray, queries: list[np.ndarray], n: int, total: int, k: int, least: np.ndarray) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of each task's best documents with at least the scores ``least``."""

    weights = [weight[own].astype(np.float64) for own in queries]  # sums stay below 2**53, so they are exact

    def share(times, m):
        return (1_000_000_000 * times) // (1_000 * times + 20 * m)

    def block(row, best):
        ids, length, ends = (np.frombuffer(row[c].as_buffer(), np.int64) for c in ("ids", "lengths", "ends"))
        slots = row["slots"].as_py()
        bitmaps = np.frombuffer(row["bitmaps"].as_buffer(), np.uint8).reshape(slots, -1)
        times, m = np.frombuffer(row["times"].as_buffer(), np.uint32), 50 + (50 * length * n) // total
        most = np.maximum.reduceat(times, np.append(0, ends[:-1])).astype(np.int64)
        # what a term adds at most: by how often it may occur, for each document
        steps = [share(np.minimum(most, up), m) for up in (*(2 * level - 1 for level in LEVELS[:-1]), 1 << 32)]
        gains = [steps[0], *(b - a for a, b in zip(steps, steps[1:], strict=False))]
        bound = np.zeros((len(queries), len(ids)))
        step = max(1, CELLS // 8 // max(1, len(every)))  # bytes of a bitmap, with eight documents each
        for level, gain in zip(LEVELS, gains, strict=True):
            one, two = _slots(every, level, slots)
            for begin in range(0, bitmaps.shape[1], step):
                cut = slice(begin * 8, min((begin + step) * 8, len(ids)))
                held = np.unpackbits(bitmaps[one, begin: begin + step] & bitmaps[two, begin: begin + step], axis=1, count=cut.stop - cut.start)
                for q, own in enumerate(queries):
                    bound[q, cut] += (weights[q] @ held[own].astype(np.float64)) * gain[cut]
        wanted = (bound >= best.least[:, None]) & (bound > 0)
        rows = np.flatnonzero(wanted.any(0))
        if not len(rows):
            return
        # the exact occurrences of all terms in documents that some query wants
        begin = np.append(0, ends[:-1])[rows]
        size = ends[rows] - begin
        at = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
        term = np.frombuffer(row["terms"].as_buffer(), np.uint64)[at]
        place = np.minimum(np.searchsorted(every, term), len(every) - 1)
        hit = every[place] == term
        key = np.repeat(rows, size)[hit] * len(every) + place[hit]
        order = np.argsort(key)
        key, often = np.append(key[order], -1), np.append(times[at[hit]][order], 0).astype(np.int64)
        for q in np.flatnonzero(wanted.any(1)):
            near = np.flatnonzero(wanted[q] & (bound[q] >= best.least[q]))
            look = near[:, None] * len(every) + queries[q]
            found = np.searchsorted(key[:-1], look)
            tf = np.where(key[found] == look, often[found], 0)
            best.add(q, (weight[queries[q]] * share(tf, m[near][:, None])).sum(1), ids[near])

    def run(batches):
        best = _Best(len(queries), k, least)
        for batch in batches:
            for i in range(batch.num_rows):
                block({c: batch.column(c)[i] for c in batch.schema.names}, best)
        for q, (score, ids) in enumerate(best.found):
            yield pa.RecordBatch.from_arrays([pa.array([q] * len(ids), pa.int32()), pa.array(ids), pa.array(score)], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query int, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each of ``items``: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Scores are above zero, and equal ones are ranked by ``doc_id``.  Rare terms weigh more, repeated ones add less and less,
    and long documents get less for each.  Items without an id or without terms have no result; items that share an id are
    one query with the terms of all of them."""
    spark = items.sparkSession
    size, total = index.agg(F.sum("documents"), F.sum("words")).first()
    kind = items.schema["item_id"].dataType.simpleString()
    results = []
    for ids, every, query, term in _query_blocks(items) if size else ():
        queries = np.split(term, np.searchsorted(query, np.arange(1, len(ids))))
        held = _corpus_counts(index, every)
        weight = np.array([floor(1000 * log((2 * size + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        nothing = np.ones(len(ids), np.int64)
        top = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        first = _search(index.where(F.col("number") < FIRST_BLOCKS), every, weight, queries, size, total, k, nothing)
        known = first.withColumn("rank", F.row_number().over(top)).where(F.col("rank") == k).select("query", "score").toArrow()
        least = nothing.copy()
        least[known["query"].to_numpy()] = known["score"].to_numpy()
        found = _search(index, every, weight, queries, size, total, k, least)
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {kind}")
        ranked = found.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
