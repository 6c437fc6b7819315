"""Approximate nearest neighbours by cosine, over graphs that are searched greedily.

Vectors are dealt into shards of bounded size.  Each shard gets a directed graph: every vector is searched for in the graph
so far, and the ones met on the way are pruned to a few edges.  An edge stays only if no kept neighbour is much
closer to its end, so edges lead in different directions and a search gets far in few steps.  A query searches every shard
with a beam of the best vectors so far.  Equal vectors are one node, so that copies don't crowd out others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.staging import settled

#: Vectors of a shard (about), edges of a node, and the width of the beam in building and in searching.
SHARD, EDGES, BUILD_BEAM, BEAM = 20_000, 32, 64, 128
#: How much closer to a kept neighbour an end must be for its edge to go.
RELAXED = 1.2
#: Nodes whose edges a search follows at once, and searches that run side by side.
STEP, TOGETHER = 4, 512


class Graph:
    """Unit vectors, and the numbers of each one's neighbours (-1 where there are fewer)."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None, start: int = 0):
        self.vectors, self.start = vectors, start
        self.edges = np.full((len(vectors), EDGES), -1, np.int32) if edges is None else edges

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Vectors join in growing batches; each batch searches the graph made of those before it."""
        graph = cls(vectors, start=int(np.argmax(vectors @ vectors.mean(0))) if len(vectors) else 0)
        order = np.random.RandomState(5).permutation(len(vectors))
        order = np.append(graph.start, order[order != graph.start])[: len(vectors)]
        begin = 1
        while begin < len(order):
            new = order[begin: begin + min(begin, TOGETHER)]
            near, _ = graph.search(vectors[new], BUILD_BEAM)
            # vectors of one batch may be neighbours too
            among = vectors[new] @ vectors[new].T
            np.fill_diagonal(among, -2)
            few = min(8, len(new) - 1)
            fellows = new[np.argpartition(-among, few, axis=1)[:, :few]] if few else np.zeros((len(new), 0), np.int64)
            graph.edges[new] = graph.pruned(new, np.concatenate([near, fellows], 1))
            graph._link_back(new)
            begin += len(new)
        return graph

    def _link_back(self, new: np.ndarray) -> None:
        """Give the ends of new edges an edge back, and prune those with too many."""
        source, end = np.repeat(new, EDGES), self.edges[new].ravel()
        source, end = source[end >= 0], end[end >= 0]
        order = np.argsort(end, kind="stable")
        ends, first, count = np.unique(end[order], return_index=True, return_counts=True)
        own = (self.edges[ends] >= 0).sum(1)
        for width in (8, 64, 1 << 40):  # ends of few new edges apart from those of many
            some = np.flatnonzero((count <= width) & (count > 0))
            for part in np.array_split(some, max(1, -(-int(count[some].sum() + EDGES * len(some)) // 50_000))) if len(some) else ():
                wide = int(count[part].max())
                place = np.minimum(first[part][:, None] + np.arange(wide), len(order) - 1)
                back = np.where(np.arange(wide) < count[part][:, None], source[order[place]], -1)
                both = np.concatenate([self.edges[ends[part]], back], 1)
                full = own[part] + count[part] > EDGES
                keep = np.argsort(both[~full] < 0, axis=1, kind="stable")[:, :EDGES]
                self.edges[ends[part[~full]]] = np.take_along_axis(both[~full], keep, 1)
                if full.any():
                    self.edges[ends[part[full]]] = self.pruned(ends[part[full]], both[full])
            count[some] = 0

    def pruned(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of the candidates ``near`` each node (-1: none), the closest that no closer kept one stands for."""
        out = np.full((len(nodes), EDGES), -1, np.int32)
        for begin in range(0, len(nodes), step := max(1, 2_000_000 // (near.shape[1] ** 2 + 1))):
            own, some = nodes[begin: begin + step], near[begin: begin + step].astype(np.int64)
            far = 2 - 2 * np.einsum("ncd,nd->nc", self.vectors[some], self.vectors[own])
            some = np.take_along_axis(some, order := np.argsort(far, axis=1), 1)
            far = np.take_along_axis(far, order, 1)
            points = self.vectors[some]
            between = 2 - 2 * points @ points.transpose(0, 2, 1)
            open_ = (some >= 0) & (some != own[:, None])
            for k in range(EDGES):
                first, row = open_.argmax(1), np.flatnonzero(open_.any(1))
                if not len(row):
                    break
                first = first[row]
                out[begin + row, k] = some[row, first]
                open_[row] &= RELAXED**2 * between[row, first] > far[row]
                open_[row, first] = False
                open_[row] &= some[row] != some[row, first][:, None]
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes met on the way to each query, nearest first, and their cosines (-1 and -2: none)."""
        out = [self._search(queries[k: k + TOGETHER], beam) for k in range(0, len(queries), TOGETHER)]
        return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros((0, beam), np.int64), np.zeros((0, beam), np.float32))

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        node, near, done = np.full((n, beam), -1, np.int64), np.full((n, beam), -2, np.float32), np.ones((n, beam), bool)
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column is for missing neighbours
        seen[:, -1] = seen[:, self.start] = True
        node[:, 0], near[:, 0], done[:, 0] = self.start, queries @ self.vectors[self.start], False
        active = np.arange(n)
        while len(active):
            own = np.argsort(done[active], axis=1, kind="stable")[:, :STEP]  # the nearest that were not followed yet
            fresh = ~np.take_along_axis(done[active], own, 1)
            done[active[:, None], own] = True
            some = self.edges[node[active[:, None], own]].astype(np.int64)
            some[~fresh] = -1
            some = np.sort(some.reshape(len(active), -1), axis=1)
            some[:, 1:][some[:, 1:] == some[:, :-1]] = -1
            some[seen[active[:, None], some]] = -1
            seen[active[:, None], some] = True
            row, place = np.nonzero(some >= 0)
            cosine = np.full(some.shape, -2, np.float32)
            cosine[row, place] = np.einsum("nd,nd->n", self.vectors[some[row, place]], queries[active[row]])
            every = np.concatenate([near[active], cosine], 1)
            order = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            near[active] = np.take_along_axis(every, order, 1)
            node[active] = np.take_along_axis(np.concatenate([node[active], some], 1), order, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], cosine == -2], 1), order, 1)
            active = active[~done[active].all(1)]
        return node, near


def _usable(vectors: DataFrame) -> DataFrame:
    """``id``, ``vector`` and its ``size``, without vectors that have no direction."""
    values = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where("id is not null and vector is not null")
    number = F.lit(0.0)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != number)
    return values.where(sound).withColumn("size", F.size("vector"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    exact /= np.abs(exact).max(1, keepdims=True)
    return (exact / np.linalg.norm(exact, axis=1, keepdims=True)).astype(np.float32)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")


def build(vectors: DataFrame, k: int = 5) -> tuple[DataFrame, int]:
    """The index of all ``vectors`` (``vec_id``, ``embedding``), for results of up to ``k`` rows, and its number of shards.

    One row for each ``shard`` and vector ``size``, written to the shared folder: vectors, edges, and for each node the ``k + 1``
    smallest ids of equal vectors, since no other copy can be among the ``k`` nearest."""
    usable = _usable(vectors)
    copies = Window.partitionBy("vector").orderBy("id")
    nodes = (usable.select("id", "vector", "size").withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
             .groupBy("vector", "size").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    nodes = settled(nodes)
    shards = max(1, -(-nodes.count() // SHARD))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        size = table["size"][0].as_py()
        raw = _matrix(table["vector"].combine_chunks(), size)
        graph = Graph.build(_unit(raw))
        ids = table["ids"].combine_chunks()
        return pa.table({"shard": table["shard"][:1], "size": table["size"][:1], "start": pa.array([graph.start]), "vectors": pa.array([raw.astype(np.float64 if raw.dtype == np.float64 else np.float32).tobytes()]),
                         "edges": pa.array([graph.edges.tobytes()]), "ids": pa.array([ids.flatten().to_numpy().tobytes()]), "ends": pa.array([ids.offsets.to_numpy()[1:].astype(np.int64).tobytes()])})

    schema = "shard int, size int, start long, vectors binary, edges binary, ids binary, ends binary"
    return settled(nodes.withColumn("shard", _shard(shards)).groupBy("shard", "size").applyInArrow(run, schema)), shards


def _nearest(graph: Graph, raw: np.ndarray, ids: np.ndarray, ends: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest found for each query, by exact cosines."""
    node, _ = graph.search(_unit(queries), BEAM)
    node = node[:, : 2 * k + 8]
    x, y = raw[node].astype(np.float64), queries.astype(np.float64)
    cosine = np.einsum("nkd,nd->nk", x, y) / (np.linalg.norm(x, axis=2) * np.linalg.norm(y, axis=1)[:, None])
    first = np.append(0, ends[:-1])
    query, place = np.nonzero(node >= 0)
    score, node = cosine[query, place], node[query, place]
    count = ends[node] - first[node]
    copy = np.repeat(first[node] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    query, score, found = np.repeat(query, count), np.repeat(score, count), ids[copy]
    other = found != own[query]
    query, score, found = query[other], score[other], found[other]
    order = np.lexsort((found, -score, query))
    query, score, found = query[order], score[order], found[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return pa.RecordBatch.from_arrays([pa.array(own[query[rank < k]]), pa.array(found[rank < k]), pa.array(score[rank < k])], ["query_id", "vec_id", "score"])


def search(index: DataFrame, shards: int, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of each row of ``queries`` (``vec_id``, ``embedding``): ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the cosine in double precision, and equal scores are ranked by ``vec_id``.  A row with the query's own id is
    no result.  Vectors are compared with others of their size; those that are null, zero or hold null or non-finite values
    take no part.  Copies of a query row give their results once."""
    asked = _usable(queries).dropDuplicates(["id", "vector"]).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graphs = index.select("shard", "size", F.lit(None).cast("long").alias("id"), F.lit(None).cast(asked.schema["vector"].dataType).alias("vector"), "start", "vectors", "edges", "ids", "ends")
    empty = [F.lit(None).cast(index.schema[c].dataType).alias(c) for c in ("start", "vectors", "edges", "ids", "ends")]
    # a shard's graph comes first, and its queries pass by it
    rows = graphs.union(asked.select("shard", "size", "id", "vector", *empty)).repartition("shard", "size").sortWithinPartitions("shard", "size", F.col("id").asc_nulls_first())

    def parts(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "size")], 1)
            is_graph = batch.column("id").is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1) | is_graph[1:] | is_graph[:-1])[: len(keys)])
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, np.append(cuts[1:], len(keys)), strict=True))

    def run(batches):
        key = known = None
        for part in parts(batches):
            at = part.column("shard")[0].as_py(), part.column("size")[0].as_py()
            if part.column("id")[0].as_py() is None:
                raw = part.column("vectors")[0].as_buffer()
                ids, ends = (np.frombuffer(part.column(c)[0].as_buffer(), np.int64) for c in ("ids", "ends"))
                raw = np.frombuffer(raw, np.float32 if raw.size == 4 * at[1] * len(ends) else np.float64).reshape(-1, at[1])
                edges = np.frombuffer(part.column("edges")[0].as_buffer(), np.int32).reshape(-1, EDGES)
                key, known = at, (Graph(_unit(raw), edges, part.column("start")[0].as_py()), raw, ids, ends)
            elif key == at:
                yield _nearest(*known, part.column("id").to_numpy(), _matrix(part.column("vector"), at[1]), k)

    found = rows.mapInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
