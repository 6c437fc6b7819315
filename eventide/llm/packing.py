"""Packing documents into training sequences of several permitted lengths.

Tokens are the UTF-8 bytes of a text and one closing zero byte; a document longer than the
longest sequence is cut into pieces.  Pieces are spread evenly over groups of bounded size, and
each group is packed best-fit: the longest piece first, into the open sequence that it fills best.
When none has room, the sequence length with the least cost for each token that can still be
expected in it is opened.  At the end every sequence shrinks to the shortest permitted length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (1_024, 2_048, 4_096, 8_192)
#: What a sequence costs besides its tokens, in tokens.
OVERHEAD = 64
PIECES_PER_GROUP = 4_000


def pack_lengths(pieces: np.ndarray, lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and the final length of each sequence.  No piece may exceed the longest length."""
    order = np.argsort(-pieces, kind="stable")
    sizes = pieces[order]
    falling = -sizes
    left = np.append(np.cumsum(sizes[::-1])[::-1], 0)  # tokens from each place in the order to the end
    bins, used, size = np.zeros(len(pieces), np.int64), [], []
    room, stacks, free = [], {}, 0  # distinct amounts of free space, the sequences with each, and their sum
    for at, (piece, n) in enumerate(zip(order.tolist(), sizes.tolist(), strict=True)):
        k = bisect_left(room, n)
        if k < len(room):
            space = room[k]
            chosen = stacks[space].pop()
            if not stacks[space]:
                del stacks[space], room[k]
            free -= space
        else:
            def cost(length, n=n, at=at):
                fitting = left[max(at + 1, int(np.searchsorted(falling, n - length)))]
                return (length + overhead) / (n + min(length - n, max(0, fitting - free))), length

            chosen, space = len(used), min((x for x in lengths if x >= n), key=cost)
            used.append(0), size.append(space)
        bins[piece] = chosen
        used[chosen] += n
        space -= n
        if space:
            if space not in stacks:
                insort(room, space)
                stacks[space] = []
            stacks[space].append(chosen)
            free += space
    allowed = np.array(sorted(lengths))
    return bins, allowed[np.searchsorted(allowed, np.array(used, np.int64))]


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """One row for each sequence: ``sequence_id``, ``length`` (tokens it may hold), ``n_tokens``, ``tokens``, and for
    its pieces in order ``doc_ids``, ``starts`` (first token within the document) and ``sizes``.

    Every row of ``docs`` is packed, repeated ones too.  Null and empty texts have nothing to pack."""
    longest = max(lengths)
    data = F.concat(F.col("text").cast("string").cast("binary"), F.lit(b"\x00"))
    texts = docs.where(F.octet_length("text") > 0)
    total = texts.agg(F.sum(F.ceil((F.octet_length("text") + 1) / longest))).first()[0] or 0
    groups = max(1, -(-int(total) // per_group))
    places = F.sequence(F.lit(0), (F.ceil((F.octet_length("text") + 1) / longest) - 1).cast("int"))
    # the outer array makes a text's bytes a value of their own, built once and not again for each piece
    cut = F.transform(F.array(data), lambda whole: F.transform(places, lambda at: whole.substr(at * longest + 1, F.lit(longest))))[0]
    cut = F.when(F.octet_length("text") < longest, F.array(data)).otherwise(cut)
    pieces = (texts.select("doc_id", F.posexplode(cut).alias("piece", "tokens"))
              .select("doc_id", (F.col("piece") * longest).cast("long").alias("start"), "tokens")
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "start", F.xxhash64("tokens")), F.lit(groups))))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
        sizes = pc.binary_length(table["tokens"]).to_numpy().astype(np.int64)
        bins, length = pack_lengths(sizes, lengths, overhead)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(np.bincount(bins, minlength=len(length)))
        offsets = pa.array(np.append(0, ends), pa.int32())
        ordered = table.take(pa.array(order))
        tokens, bounds = ordered["tokens"].to_pylist(), np.append(0, ends)
        lists = [pa.ListArray.from_arrays(offsets, pa.concat_arrays(c.chunks)) for c in (ordered["doc_id"], ordered["start"], pa.chunked_array([sizes[order]]))]
        part = table["part"][0].as_py()
        return pa.table([pa.array((part << 32) + np.arange(len(length))), pa.array(length), pa.array(np.bincount(bins, sizes).astype(np.int64)),
                         pa.array([b"".join(tokens[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()), *lists],
                        names=["sequence_id", "length", "n_tokens", "tokens", "doc_ids", "starts", "sizes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("part").applyInArrow(run, f"sequence_id long, length long, n_tokens long, tokens binary, doc_ids array<{kind}>, starts array<long>, sizes array<long>")
