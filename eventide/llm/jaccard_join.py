"""Documents whose sets of four-word shingles are alike, and the groups that they form.

Shingles are hashed into groups, and a document becomes a point: how many shingles it has in each
group.  The sum of the smaller counts bounds how many shingles two documents can share.

1. Equal sets are one node.  In a common order of all shingles, rare ones first, two alike sets share one of
   the first few; only those are compared across documents.
2. Each such shingle links its documents to the first of them, where the sets prove alike.  That settles large
   groups of copies without looking at all their pairs.
3. Shingles whose documents are still in different groups get an R-tree of points, which finds all
   pairs across groups that can be alike; these are verified too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.sizing import small_side
from eventide.llm.graph import components
from eventide.llm.rtree import LEAF, CountTree
from eventide.llm.samples import fitted, hashed_sample
from eventide.llm.staging import settled
from eventide.llm.texts import NOT_SPACE, Texts, mix, pieces, slices, span_hashes

WORDS = 4
PERCENT = 85
GROUPS = 256
#: Groups of the finer counts that are compared before whole sets are.
FINE = 1_024
#: Shingles that so many of the sampled documents share come last in the order.
SAMPLE, FREQUENT = 2_000, 4
#: Documents of one shingle that are compared in one go; more are split into parts, and the parts paired.
BLOCK = 1_000
LATE = np.uint64(1 << 63)


def shingles(texts: Texts, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (63 bits) of each text, sorted, and how many each text has.

    A text with fewer words is one shingle; one without words has none."""
    low = texts.lower()
    starts, ends, per_text = low.words(NOT_SPACE)
    hashes = span_hashes(low.prefix_sums(), starts, ends)
    first = np.cumsum(per_text) - per_text
    many = np.where(per_text == 0, 0, np.maximum(per_text - words + 1, 1))
    row = np.repeat(np.arange(len(texts)), many)
    at = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(len(row))
    total = np.repeat(np.minimum(per_text, words), many).astype(np.uint64)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    for k in range(words):
        total = mix(total + np.where(k < per_text[row], padded[at + k], np.uint64(0)))
    total >>= np.uint64(1)
    order = np.lexsort((total, row))
    total, row = total[order], row[order]
    new = np.append(True, (total[1:] != total[:-1]) | (row[1:] != row[:-1]))[: len(total)]
    return total[new], np.bincount(row[new], minlength=len(texts))


def frequent_shingles(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """Shingles that occur in several documents of a bounded sample.  They only set the order of comparison."""
    def count(sample: pa.Table) -> np.ndarray:
        found = [shingles(t, words)[0] for t in pieces(sample["text"].combine_chunks())]
        names, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
        return names[counts >= FREQUENT]

    return fitted(hashed_sample(docs, SAMPLE, ["text"]), count)


def _version(docs: DataFrame) -> Column:
    """Tells apart the texts that share an id."""
    return F.xxhash64(docs["text"].cast("string"))


def profiles(docs: DataFrame, frequent: np.ndarray, percent: int, words: int) -> DataFrame:
    """For each row ``doc_id``, the ``digest``, size ``n`` and ``counts`` of its set, and the shingles to compare."""

    def run(batches):
        for batch, texts in slices(batches, "text"):
            found, n = shingles(texts, words)
            row, ends = np.repeat(np.arange(len(texts)), n), np.cumsum(n)
            counts = _counts(found, row, len(texts), GROUPS)
            sums = [np.append(np.uint64(0), np.cumsum(mix(found + np.uint64(k)))) for k in (1, 2)]
            digest = np.stack([s[ends] - s[ends - n] for s in sums], 1)
            if len(frequent):
                late = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found
                found = np.where(late, found | LATE, found)
                found = found[np.lexsort((found, row))]
            few = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            first = np.repeat(ends - n - (np.cumsum(few) - few), few) + np.arange(few.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array([d.tobytes() for d in digest], pa.binary()), pa.array(n.astype(np.int64)),
                 counts,
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(few)), pa.int32()), pa.array(found[first].view(np.int64)))],
                ["doc_id", "version", "digest", "n", "counts", "compare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string"), _version(docs).alias("version")).mapInArrow(run, f"doc_id {kind}, version long, digest binary, n long, counts binary, compare array<long>")


def _counts(found: np.ndarray, row: np.ndarray, rows: int, groups: int) -> pa.Array:
    """How many shingles of each text fall into each group; as single bytes where counts are small."""
    counts = np.bincount(row * groups + (found % np.uint64(groups)).astype(np.int64), minlength=rows * groups).reshape(-1, groups)
    return pa.array([c.astype(np.uint8 if c.max() < 256 else np.uint32).tobytes() for c in counts], pa.binary())


def _points(counts: pa.Array, groups: int = GROUPS) -> np.ndarray:
    values = counts.to_pylist()
    out = np.zeros((len(values), groups), np.int32)
    small = np.array([len(v) == groups for v in values], bool)
    for kind, rows in ((np.uint8, np.flatnonzero(small)), (np.uint32, np.flatnonzero(~small))):
        out[rows] = np.frombuffer(b"".join(values[r] for r in rows), kind).reshape(-1, groups)
    return out


def _possible(pairs: DataFrame, points: DataFrame, percent: int, groups: int) -> DataFrame:
    """The pairs whose counts allow for enough shared shingles."""
    kind = pairs.schema["a"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part in (batch.slice(k, 1_000) for k in range(0, batch.num_rows, 1_000)):
                x, y = _points(part.column("x"), groups), _points(part.column("y"), groups)
                may = np.minimum(x, y).sum(1, dtype=np.int64) * (100 + percent) >= percent * (x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64))
                yield part.select(["a", "b"]).filter(pa.array(may))

    near = pairs.join(points.select(F.col("id").alias("a"), F.col("counts").alias("x")), "a").join(points.select(F.col("id").alias("b"), F.col("counts").alias("y")), "b")
    return settled(near.select("a", "b", "x", "y").mapInArrow(run, f"a {kind}, b {kind}"))


def alike(docs: DataFrame, pairs: DataFrame, points: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose shingle sets are alike."""
    kind = pairs.schema["a"].dataType.simpleString()

    def sets(batches):
        for batch, texts in slices(batches, "text"):
            found, n = shingles(texts, words)
            ends = np.cumsum(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([found[e - k: e].tobytes() for e, k in zip(ends, n, strict=True)], pa.binary()),
                                              _counts(found, np.repeat(np.arange(len(texts)), n), len(texts), FINE)], ["id", "items", "counts"])

    def verify(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    near = _possible(pairs, points, percent, GROUPS)
    ids = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
    items = settled(docs.select("doc_id", F.col("text").cast("string")).join(small_side(ids), "doc_id").mapInArrow(sets, f"id {kind}, items binary, counts binary"))
    near = _possible(near, items, percent, FINE)
    full = near.join(items.select(F.col("id").alias("a"), F.col("items").alias("x")), "a").join(items.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
    return full.select("a", "b", "x", "y").mapInArrow(verify, f"a {kind}, b {kind}")


def _across(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that share a shingle, are in different groups and can be alike."""
    kind = mixed.schema["id"].dataType.simpleString()
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    # with one part this is (0, 0); else every part meets every other, and itself
    spread = (mixed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("shingle", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "component", "counts"))

    def pairs_of(table: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the table that can be alike, where block ``k`` is the rows from ``bounds[k]`` to ``bounds[k + 1]``."""
        points = _points(table["counts"])
        group, own, i, j = (table[c].to_numpy() for c in ("component", "own", "i", "j"))
        begins, size, found, total = bounds[:-1], np.diff(bounds), [], points.sum(1, dtype=np.int64)
        for n in range(2, LEAF + 1):  # blocks too small for a tree: all pairs of all blocks of one size
            x, y = np.triu_indices(n, 1)
            a, b = ((begins[size == n][:, None] + k).ravel() for k in (x, y))
            a, b = a[group[a] != group[b]], b[group[a] != group[b]]
            for k in range(0, len(a), 20_000):
                p, q = points[a[k: k + 20_000]], points[b[k: k + 20_000]]
                may = np.minimum(p, q).sum(1, dtype=np.int64) * (100 + percent) >= percent * (total[a[k: k + 20_000]] + total[b[k: k + 20_000]])
                found.append((a[k: k + 20_000][may], b[k: k + 20_000][may]))
        for begin, end in zip(begins[size > LEAF], bounds[1:][size > LEAF], strict=True):
            left, right = (begin + np.flatnonzero(own[begin:end] == part) for part in (i[begin], j[begin]))
            if len(left) and len(right):
                q, p = CountTree(points[left], percent).search(points[right])
                keep = group[left[p]] != group[right[q]]
                found.append((left[p[keep]], right[q[keep]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2

    def run(batches):
        rest = None  # rows of a block that may go on in the next batch
        for batch in _closed(batches):
            parts = [b for b in (rest, batch) if b is not None]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            keys = np.stack([table[c].to_numpy() for c in ("shingle", "i", "j")], 1)
            bounds = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(keys)]])
            if batch is not None:
                bounds = bounds[:-1]
                rest = table.slice(bounds[-1]).combine_chunks().to_batches()[0]
            a, b = pairs_of(table, bounds)
            ids = table["id"].to_numpy()
            pairs = np.unique(np.stack([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return spread.repartition("shingle", "i", "j").sortWithinPartitions("shingle", "i", "j").mapInArrow(run, f"a {kind}, b {kind}").distinct()


def _closed(batches):
    """The batches, and None after the last."""
    yield from batches
    yield None


def groups(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable over alike documents.

    Texts without words are alike to nothing.  Rows that share an id count as one document; rows without an id
    get the group of an equal set, or none.  Ids must be integers."""
    return _grouped(docs, percent, words).drop("version")


def _grouped(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """The result of ``groups`` with the ``version`` of each row's text."""
    found = settled(profiles(docs, frequent_shingles(docs, words), percent, words))
    filled = found.where("n > 0 and doc_id is not null")
    nodes = settled(filled.groupBy("digest").agg(F.min("doc_id").alias("id")))  # alone, so that Spark can split the rows of a digest with many
    points = filled.join(nodes, "digest").where("doc_id = id").select("id", "counts", "compare")
    compared = points.select("id", F.explode("compare").alias("shingle"))
    points = points.select("id", "counts")
    shared = compared.groupBy("shingle").agg(F.min("id").alias("lead"), F.max("id").alias("last"), F.count("*").alias("size")).where("lead < last")
    members = settled(compared.join(shared, "shingle").select("shingle", "id", "lead", "size"))
    links = settled(alike(docs, members.where("id > lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct(), points, percent, words))
    joined = components(links)
    placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_ = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    mixed = placed.join(open_, "shingle").join(points, "id").select("shingle", "id", "component", "size", "counts")
    more = alike(docs, _across(mixed, percent), points, percent, words)
    final = components(links.union(more))
    return (found.join(nodes, "digest", "left").join(final, "id", "left")
            .select("doc_id", "version", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "id")).alias("component_id")))


def keep_one(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """``docs`` with one document of each group, all columns as they were; repeated rows stay once.

    Rows without an id stay.  Of several texts under one id, those that are near copies of earlier documents go."""
    found = settled(_grouped(docs, percent, words))
    gone = found.where("component_id != doc_id").select(F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version")).distinct()
    again = found.where("component_id = doc_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (_version(docs) == gone["gone_version"]), "left_anti")
    again = small_side(settled(again))
    return kept.join(again, "doc_id", "left_anti").union(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)
