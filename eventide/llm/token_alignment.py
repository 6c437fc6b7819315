"""How the tokens of two vocabularies correspond, over a whole corpus.

Vocabulary A is a byte-level BPE read from a ``tokenizers`` JSON file, vocabulary B a ``sentencepiece`` model.

1. Every text is encoded whole by both.  Where a token of each ends at the same byte and both next tokens start with a
   space, the text is cut: such anchors stand between words, and what lies between two of them is a window.
2. A window is a pair of token id tuples.  The same words recur all the time, so each tuple pair is aligned once and
   remembered.
3. Links, which are pairs of overlapping tokens, are counted over the corpus.  Each slice of documents sends its
   distinct pairs once and gets their counts back, so no table of all pairs has to fit anywhere.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from json import loads

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.staging import settled
from eventide.llm.texts import slices

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level BPE splits a text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between other characters always begins a token, so equal words of a slice are encoded once.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
#: Longer runs of white space exceed the stack of the fast encoder.
LONG_BLANK = re.compile(r"\s{2000}")
#: Bytes of text whose links are counted together, and windows remembered by a worker.
SLICE, REMEMBERED = 3 << 20, 150_000
#: Stands between the two id tuples of a window.
APART = np.int32(-1).tobytes()
DOCUMENT = "struct<doc_id:{kind},n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,pairs:binary,times:binary>"


class Encoders:
    """Both vocabularies, the bytes of each of their tokens, and the windows aligned so far."""

    def __init__(self, byte_json: bytes, piece_model: bytes):
        model = loads(byte_json)["model"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        if any(model["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(merges)):
            raise ValueError("the byte-level vocabulary does not number its tokens by merge order")
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if i < 256 + len(merges)}
        self.byte_json = byte_json
        self.fast = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in names):
            raise ValueError("the piece vocabulary has tokens that reach over the end of a word")
        self.a = sorted(ranks, key=ranks.get)
        self.b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in names]
        self.a_size, self.b_size = (np.array([len(t) for t in own]) for own in (self.a, self.b))
        self.a_space, self.b_space = (np.array([t.startswith(b" ") for t in own]) for own in (self.a, self.b))
        # ids as text, by what follows them: another token of the same side, or the other side, the next group, the end
        self.a_names, self.b_names = (np.array([[f"{i}{mark}" for i in range(len(own))] for mark in marks], object) for own, marks in ((self.a, ",|"), (self.b, ",;\n")))
        self.forget()

    def forget(self) -> None:
        self.windows: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.links, self.link_ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def by_a(self, word: str) -> list[int]:
        if len(word) >= 2000 and LONG_BLANK.search(word):
            plain = tokenizers.Tokenizer.from_str(self.byte_json.decode())
            plain.encode_special_tokens = True
            return plain.encode(" " + word, add_special_tokens=False).ids
        return self.fast.encode_ordinary(" " + word)


@lru_cache(maxsize=1)
def encoders(byte_json: bytes, piece_model: bytes) -> Encoders:
    return Encoders(byte_json, piece_model)


def _runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``first`` on, one run after another."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _encoded(known: Encoders, texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Token ids of all texts by A (with a space before each text) and by B, and how many each text has.

    A text whose tokens do not give its bytes back has none."""
    words = [WORD_GAP.split(t) if t else [] for t in texts]
    n_words, place = np.array([len(w) for w in words], np.int64), {}
    number = np.array([place.setdefault(w, len(place)) for w in chain.from_iterable(words)], np.int64)
    del words
    coded = [known.by_a(w) for w in place], known.pieces.encode(list(place)) if place else []
    right = np.array([b"".join(map(known.a.__getitem__, a)) == b" " + w.encode() == b"".join(map(known.b.__getitem__, b)) for w, a, b in zip(place, *coded, strict=True)], bool)
    of = np.repeat(np.arange(len(texts)), n_words)
    wrong = np.bincount(of, ~right[number], len(texts)) > 0
    number, of = number[~wrong[of]], of[~wrong[of]]
    out = []
    for lists in coded:
        size = np.array([len(x) for x in lists], np.int64)
        ids = np.fromiter(chain.from_iterable(lists), np.int32, int(size.sum()))
        out += [ids[_runs((np.cumsum(size) - size)[number], size[number])], np.bincount(of, size[number], len(texts)).astype(np.int64)]
    return tuple(out)


def _windows(known: Encoders, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For tokens of several texts, one after another: the number and the last byte of each window, and where groups end."""
    a_end, b_end = np.cumsum(known.a_size[a]), np.cumsum(known.b_size[b])
    is_end = np.zeros(a_end[-1] + 1, bool)
    is_end[a_end] = True
    shared = b_end[is_end[b_end]]
    next_a, next_b = np.searchsorted(a_end, shared) + 1, np.searchsorted(b_end, shared) + 1
    anchor = np.append(known.a_space[a[next_a[:-1]]] & known.b_space[b[next_b[:-1]]], True)
    i, k = (np.append(0, x[anchor]) for x in (next_a, next_b))
    a_ids, b_ids, number, before = a.tobytes(), b.tobytes(), known.windows.setdefault, len(known.windows)
    numbers = np.array([number(a_ids[p:q] + APART + b_ids[r:s], len(known.windows)) for p, q, r, s in
                        zip((4 * i[:-1]).tolist(), (4 * i[1:]).tolist(), (4 * k[:-1]).tolist(), (4 * k[1:]).tolist(), strict=True)], np.int64)
    new = np.flatnonzero(numbers >= before)
    new = new[np.unique(numbers[new], return_index=True)[1]]
    if len(new):
        _align(known, a, b, a_end, b_end, next_a, next_b, *(x[new + side] for x in (i, k) for side in (0, 1)))
    return numbers, shared[anchor], shared


def _align(known: Encoders, a, b, a_end, b_end, next_a, next_b, i, i_stop, k, k_stop) -> None:
    """Remember the groups and links of new windows: tokens ``i`` to ``i_stop`` by A, ``k`` to ``k_stop`` by B."""
    own_a, own_b = _runs(i, i_stop - i), _runs(k, k_stop - k)
    # groups as text: the A tokens of a group, then its B tokens
    closes_a, closes_b = np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)
    closes_a[next_a - 1], closes_b[next_b - 1] = 1, 1
    closes_b[k_stop - 1] = 2
    group_a, group_b = (np.cumsum(x > 0) - (x > 0) for x in (closes_a[own_a], closes_b[own_b]))
    names = np.empty(len(own_a) + len(own_b), object)
    names[np.arange(len(own_a)) + np.searchsorted(group_b, group_a)] = known.a_names[closes_a[own_a], a[own_a]]
    names[np.arange(len(own_b)) + np.searchsorted(group_a, group_b, side="right")] = known.b_names[closes_b[own_b], b[own_b]]
    known.groups += "".join(names.tolist()).split("\n")[:-1]
    # the B tokens that each A token overlaps
    first = np.searchsorted(b_end, a_end[own_a] - known.a_size[a[own_a]], side="right")
    count = np.searchsorted(b_end, a_end[own_a]) + 1 - first
    links = np.repeat(a[own_a].astype(np.int64) << 32, count) | b[_runs(first, count)]
    ends = np.cumsum(count)[np.cumsum(i_stop - i) - 1]
    known.link_ends = np.append(known.link_ends, len(known.links) + ends)
    known.links = np.append(known.links, links)


def _aligned_slice(known: Encoders, ids: pa.Array, column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The documents of a slice as structs, the distinct pairs of all of them, and how often each occurs."""
    if len(known.groups) > REMEMBERED:
        known.forget()
    n = len(column)
    a, n_a, b, n_b = _encoded(known, column.to_pylist())
    n_groups, n_links = np.zeros(n, np.int64), np.zeros(n, np.int64)
    digests, places, times = [""] * n, [b""] * n, [b""] * n
    pairs = totals = np.zeros(0, np.int64)
    if len(a):
        filled = np.flatnonzero(n_a)
        numbers, ends, shared = _windows(known, a, b)
        text_ends = np.cumsum(known.a_size[a])[np.cumsum(n_a[filled]) - 1]  # every text begins with a space, so windows end with it
        n_groups[filled] = np.diff(np.searchsorted(shared, text_ends, side="right"), prepend=0)
        of_text = np.append(0, np.searchsorted(ends, text_ends, side="right"))
        used, inverse = np.unique(numbers, return_inverse=True)
        sizes = np.diff(known.link_ends)[used]
        pairs, place = np.unique(known.links[_runs(known.link_ends[used], sizes)], return_inverse=True)
        count = sizes[inverse]
        link = place[_runs((np.cumsum(sizes) - sizes)[inverse], count)]
        totals = np.bincount(link, minlength=len(pairs))
        reach = np.append(0, np.cumsum(count))[of_text]
        n_links[filled] = np.diff(reach)
        groups = list(map(known.groups.__getitem__, numbers.tolist()))
        for k, i in enumerate(filled.tolist()):
            own, often = np.unique(link[reach[k]: reach[k + 1]], return_counts=True)
            places[i], times[i] = own.astype(np.uint32).tobytes(), often.astype(np.uint32).tobytes()
            digests[i] = sha256(";".join(groups[of_text[k]: of_text[k + 1]]).encode()).hexdigest()
    rows = pa.StructArray.from_arrays(
        [ids, *(pa.array(x) for x in (n_a, n_b, n_groups, n_links)), pa.array(digests, pa.string()), pa.array(places, pa.binary()), pa.array(times, pa.binary())],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
    return rows, pairs, totals


def _aligned(docs: DataFrame, byte_json: bytes, piece_model: bytes) -> DataFrame:
    """One row for each slice of documents: ``slice``, ``docs``, and its distinct ``pairs`` with their ``totals``."""

    def run(batches):
        known = encoders(byte_json, piece_model)
        number = TaskContext.get().partitionId() << 32
        for batch, _ in slices(batches, "text", SLICE):
            rows, pairs, totals = _aligned_slice(known, batch.column("doc_id"), batch.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)) for x in (rows, pairs, totals)]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], ["slice", "docs", "pairs", "totals"])
            number += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"slice long, docs array<{DOCUMENT.format(kind=kind)}>, pairs array<long>, totals array<long>")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` (A id times 2**32 plus B id), its ``count`` in the corpus, and whether it is the ``best`` of its B id."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "totals")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.totals").alias("count"))
    each = settled(each)
    b_id = F.col("pair").bitwiseAND((1 << 32) - 1)
    top = each.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("most"))  # a row for each token of B at most
    return each.join(F.broadcast(top), b_id == F.col("b_id")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """For each row its ``doc_id``, numbers of tokens (``n_a``, ``n_b``), of groups between shared token ends and of links
    (``n_groups``, ``n_links``), ``n_best`` (links whose pair is the corpus-wide most frequent of its B token), ``count_sum``
    (corpus-wide counts of all its links) and ``groups_sha256``, a digest of the groups' token ids.

    ``folder`` holds the two vocabulary files, on the driver only; it defaults to ``TOKENIZER_DIR``.  Null and empty texts,
    and those whose tokens do not give their bytes back (such as texts with U+2581), have no tokens: zeros and an empty
    digest.  Repeated rows and rows without an id are counted like any other."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    aligned = settled(_aligned(docs, *files))
    sent = aligned.select("slice", F.posexplode("pairs").alias("place", "pair"))
    back = (sent.join(_pair_counts(aligned), "pair").groupBy("slice")
            .agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("known")))

    def run(batches):
        for batch in batches:
            for rows, known in zip(batch.column("docs"), batch.column("known"), strict=True):
                rows, known = rows.values, known.values
                count, best = (known.field(k).to_numpy(zero_copy_only=False) if known is not None else np.zeros(0, np.int64) for k in (1, 2))
                n_best, count_sum = [], []
                for own, often in zip(rows.field("pairs").to_pylist(), rows.field("times").to_pylist(), strict=True):
                    own, often = np.frombuffer(own, np.uint32), np.frombuffer(often, np.uint32).astype(np.int64)
                    n_best.append(int(often[best[own].astype(bool)].sum()))
                    count_sum.append(int((often * count[own]).sum()))
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
                yield pa.RecordBatch.from_arrays([*(rows.field(c) for c in names), pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), rows.field("groups_sha256")],
                                                 [*names, "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (aligned.select("slice", "docs").join(back, "slice", "left").select("docs", "known")
            .mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
