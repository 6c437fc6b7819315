"""Texts of an Arrow batch as one byte array, split into words and hashed in whole-array steps.

Hashes of substrings come from prefix sums: each byte is replaced by a random 64-bit value
and weighted by a power of an odd base, so the hash of any span costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.RandomState(7).randint(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_codes = np.arange(256)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
#: Bytes that belong to a word when words end at ASCII white space.
NOT_SPACE = ~((_codes == 32) | ((_codes >= 9) & (_codes <= 13)))
#: Bytes that belong to a word when words are ASCII letters, digits and everything beyond ASCII.
WORD_BYTE = ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 65) & (_codes <= 90)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)

_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the life of the worker."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """UTF-8 bytes of some texts, one after another; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = whole[at[0]: at[-1]]
        self.offsets = at - at[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Texts:
        texts = object.__new__(cls)
        texts.data, texts.offsets = data, offsets
        return texts

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts.of(LOWER[self.data], self.offsets)

    def part(self, first: int, stop: int) -> Texts:
        """Some of the texts."""
        at = self.offsets[first: stop + 1]
        return Texts.of(self.data[at[0]: at[-1]], at - at[0])

    def cut(self, begin: int, end: int) -> Texts:
        """The bytes from ``begin`` to ``end`` as one text."""
        data = self.data[begin:end]
        return Texts.of(data, np.array([0, len(data)]))

    def words(self, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and how many words each text has."""
        inside = in_word[self.data]
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self), np.int64)
        first = np.zeros(len(inside) + 1, dtype=bool)
        first[self.offsets] = True
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        starts = np.flatnonzero(inside & (~before | first[:-1]))
        ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        return starts, ends, np.diff(np.searchsorted(starts, self.offsets))

    def prefix_sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers(BASE, len(self.data)), out=sums[1:])
        return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches so that the texts of a piece take at most ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = Texts(batch.column(column)).offsets[1:]
        begin = 0
        while begin < batch.num_rows:
            base = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, base + limit, side="right")))
            piece = batch.slice(begin, end - begin)
            yield piece, Texts(piece.column(column))
            begin = end


def pieces(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column in parts of at most ``limit`` bytes."""
    for _, texts in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text", limit):
        yield texts
