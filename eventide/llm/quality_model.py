"""Page quality from two views trained together.

One classifier reads the text, the other only what is known about the page: its source, language
and size.  Over some rounds each labels the unlabelled pages it is surest about, and the other
learns from them.  Both views are then calibrated on labelled rows and combined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.linear import balanced, fit_logistic, sigmoid
from eventide.llm.samples import hashed_sample, labelled_sample
from eventide.llm.texts import NOT_SPACE, Texts, pieces, slices, span_hashes

PER_VALUE = 3_000
UNLABELLED = 4_000
ROUNDS = 4
#: Share of the pool, by predicted value, that each view labels for the other in a round.
CONFIDENT = 0.05
SOURCES, LANGS, SIZES = 64, 16, 24
COLUMNS = ["text", "lang", "source", "n_chars"]


def text_view(texts: Texts) -> np.ndarray:
    """Byte shares, and how long, varied and repetitive the words are."""
    starts, ends, per_text = texts.words(NOT_SPACE)
    row = np.repeat(np.arange(len(texts)), per_text)
    hashes = span_hashes(texts.prefix_sums(), starts, ends)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((hashes, row))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    n, words = len(texts), np.maximum(per_text, 1)
    size = np.maximum(np.diff(texts.offsets), 1)
    shares = np.zeros((n, 256), np.float32)
    for i in range(n):
        shares[i] = np.bincount(texts.data[texts.offsets[i]: texts.offsets[i + 1]], minlength=256)
    shape = np.stack([np.bincount(row[order], new, n) / words, np.bincount(row, same, n) / words,
                      np.bincount(row, ends - starts, n) / words / 10, np.log1p(per_text) / 5, per_text < 50], 1)
    return np.hstack([np.sqrt(shares / size[:, None]), shape.astype(np.float32)])


def page_view(batch) -> np.ndarray:
    """Source, language and size class as indicators; unknown values have classes of their own."""
    def hashed(name, n):
        return np.array([zlib.crc32(str(v).encode()) % (n - 1) + 1 if v is not None else 0 for v in batch[name].to_pylist()], np.int64)

    chars = np.array([-1 if v is None else max(0, v) for v in batch["n_chars"].to_pylist()], float)
    size = np.where(chars < 0, 0, np.minimum(1 + np.log2(chars.clip(0) + 1), SIZES - 1)).astype(np.int64)
    rows = np.arange(len(size))
    view = np.zeros((len(size), SOURCES + LANGS + SIZES), np.float32)
    view[rows, hashed("source", SOURCES)] = 1
    view[rows, SOURCES + hashed("lang", LANGS)] = 1
    view[rows, SOURCES + LANGS + size] = 1
    return view


@dataclass
class QualityModel:
    views: list[tuple[np.ndarray, np.ndarray]]
    combine: tuple[np.ndarray, np.ndarray]
    scale: list[tuple[np.ndarray, np.ndarray]]

    def predict(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality by text, by page data, and by both."""
        margins = np.hstack([x @ w + b for x, (w, b) in zip((text, page), self.views, strict=True)])
        alone = [sigmoid(margins[:, [k]] @ w + b) for k, (w, b) in enumerate(self.scale)]
        return np.hstack([*alone, sigmoid(margins @ self.combine[0] + self.combine[1])])


def cotrain(views: list[np.ndarray], good: np.ndarray, pools: list[np.ndarray], share_good: float,
            rounds: int = ROUNDS) -> QualityModel:
    """Train both views on labelled rows and on what the other view is sure of in the pool.

    A third of the labelled rows is kept for calibration and weighed back to ``share_good``, the share of
    good pages among all labelled ones."""
    held = np.arange(len(good)) % 3 == 0
    given = [np.full(len(pools[0]), -1.0) for _ in views]  # pseudo-labels for each view
    models = []
    for _ in range(rounds + 1):
        models = []
        for x, pool, label in zip(views, pools, given, strict=True):
            y = np.concatenate([good[~held], label[label >= 0]])
            models.append(fit_logistic(np.vstack([x[~held], pool[label >= 0]]), y[:, None], balanced(y)))
        for k, (w, b) in enumerate(models):
            margin, other = (pools[k] @ w + b)[:, 0], given[1 - k]
            free = np.flatnonzero(other < 0)
            take = int(CONFIDENT * len(margin) / 2)
            ranked = free[np.argsort(margin[free], kind="stable")]
            for chosen, value in ((ranked[:take], 0), (ranked[::-1][:take], 1)):
                sure = np.abs(margin[chosen]) > 2
                other[chosen[sure & ((margin[chosen] > 0) == value)]] = value
    margins, y = np.hstack([x[held] @ w + b for x, (w, b) in zip(views, models, strict=True)]), good[held]
    weight = balanced(y) * np.where(y > 0, share_good, 1 - share_good)
    fitted = [fit_logistic(margins[:, c], y[:, None], weight, steps=400) for c in ([0], [1], [0, 1])]
    return QualityModel(models, fitted[2], fitted[:2])


def train(docs: DataFrame, labels: DataFrame, per_value: int = PER_VALUE, unlabelled: int = UNLABELLED) -> QualityModel:
    """Fit on at most ``per_value`` labelled documents of each kind and ``unlabelled`` others."""
    known = labels.where("quality in (0, 1)")
    share = known.agg(F.avg("quality")).first()[0]
    sample = labelled_sample(docs, known, "quality", per_value, COLUMNS).toArrow()
    pool = hashed_sample(docs, unlabelled, COLUMNS, without=known).toArrow()
    views, pools = ([np.vstack([np.zeros((0, 261), np.float32), *map(text_view, pieces(t["text"].combine_chunks()))]), page_view(t)] for t in (sample, pool))
    return cotrain(views, sample["label"].to_numpy().astype(float), pools, 0.5 if share is None else float(share))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``p_text``, ``p_page``, ``p_quality`` and ``good`` (``p_quality`` of one half or more), for each row.

    A null text counts as empty; null page data count as unknown."""

    def run(batches):
        for batch, texts in slices(batches, "text"):
            p = model.predict(text_view(texts), page_view(batch)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in p.T), pa.array(p[:, 2] >= 0.5)],
                                             ["doc_id", "p_text", "p_page", "p_quality", "good"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *COLUMNS).mapInArrow(run, f"doc_id {kind}, p_text double, p_page double, p_quality double, good boolean")
