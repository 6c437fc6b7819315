"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another.  Each model sees the words of the text and the
predictions for the categories before it; while training, those come from models that did not
see the row (out-of-fold), so later models learn how far to trust them.

Features are whole words and word beginnings of 4 to 8 bytes, which also catch inflected and
compound forms that training has not seen.  Only features that training texts link with
toxicity are kept, and the length of the text is one more feature, as long texts have some by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.linear import balanced, fit_logistic, sigmoid
from eventide.llm.samples import fitted, labelled_sample
from eventide.llm.texts import BASE, WORD_BYTE, Texts, mix, pieces, slices, span_hashes

#: From the rarest to the broadest; the last one decides.
CATEGORIES = ("severe", "repeated", "toxic")
#: Distinct abusive terms that put a text labelled toxic into the first two categories.
SEVERE_TERMS, REPEATED_TERMS = 5, 2
PREFIXES = (4, 5, 6, 7, 8)
PER_VALUE = 4_000
MAX_FEATURES = 2_000
FOLDS = 4


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: list[np.ndarray]  # for each category: features, then earlier categories
    intercepts: list[float]

    def __post_init__(self):
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.features >> np.uint64(44)] = True

    def counts(self, texts: Texts) -> np.ndarray:
        """Which features each text has, as 0 and 1, and last its length on a log scale."""
        found = np.zeros((len(texts), len(self.features) + 1), np.float32)
        found[:, -1] = np.log1p(np.diff(texts.offsets)) / 10
        for row, hashes in _hashes(texts):
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
            if len(maybe) and len(self.features):
                at = np.minimum(np.searchsorted(self.features, hashes[maybe]), len(self.features) - 1)
                hit = self.features[at] == hashes[maybe]
                found[row[maybe[hit]], at[hit]] = 1
        return found

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of all categories, in the order of the chain."""
        done = np.zeros((len(x), 0), np.float32)
        for w, b in zip(self.weights, self.intercepts, strict=True):
            done = np.column_stack([done, sigmoid(np.column_stack([x, done]) @ w + b)])
        return done


def _hashes(texts: Texts):
    """Text number and hash of every word and word beginning."""
    low = texts.lower()
    starts, ends, per_text = low.words(WORD_BYTE)
    sums, row = low.prefix_sums(), np.repeat(np.arange(len(texts)), per_text)
    yield row, span_hashes(sums, starts, ends)
    for n in PREFIXES:
        long = ends - starts > n
        yield row[long], mix(span_hashes(sums, starts[long], starts[long] + n) + np.uint64(n))


def _distinct(texts: Texts) -> np.ndarray:
    """The hashes of each text, every one once a text."""
    out = []
    for row, found in _hashes(texts):
        _, once = np.unique(mix(found + row.astype(np.uint64) * np.uint64(BASE)), return_index=True)
        out.append(found[once])
    return np.concatenate(out)


def _select_features(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """The most frequent hashes of those that toxic texts have nearly to themselves."""
    names, with_toxic = np.unique(np.concatenate([_distinct(t) for t in pieces(texts.filter(pa.array(toxic > 0)))]), return_counts=True)
    names, with_toxic = names[with_toxic >= 3], with_toxic[with_toxic >= 3]
    if not len(names):
        return names
    total = with_toxic.copy()
    for clean in pieces(texts.filter(pa.array(toxic == 0))):
        hashes = _distinct(clean)
        at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
        total += np.bincount(at[names[at] == hashes], minlength=len(names))
    # with so many candidates, so few texts could all be toxic by chance; twice as many, as some texts are copies
    least = 2 * np.log(len(names)) / -np.log(toxic.mean())
    good = np.flatnonzero((with_toxic >= max(3, least)) & (with_toxic > 0.9 * total))
    return np.sort(names[good[np.argsort(-with_toxic[good], kind="stable")[:MAX_FEATURES]]])


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Train the chain on texts labelled toxic (1) or not (0).  With one label value only, nothing is toxic."""
    toxic = np.asarray(toxic, np.float32)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(0, np.uint64), [np.zeros(k, np.float32) for k in range(1, len(CATEGORIES) + 1)], [-10.0] * len(CATEGORIES))
    model = ToxicityModel(_select_features(texts, toxic), [], [])
    x = np.vstack([model.counts(t) for t in pieces(texts)])
    terms = x[:, :-1].sum(1)
    targets = [toxic * (terms >= SEVERE_TERMS), toxic * (terms >= REPEATED_TERMS), toxic]
    fold = np.arange(len(x)) % FOLDS
    for y in targets:
        held_out = np.zeros(len(x), np.float32)
        for k in range(FOLDS):
            w, b = fit_logistic(x[fold != k], y[fold != k, None], balanced(y[fold != k]), l2=1e-5, rate=0.3)
            held_out[fold == k] = sigmoid(x[fold == k] @ w + b)[:, 0]
        w, b = fit_logistic(x, y[:, None], balanced(y), l2=1e-5, rate=0.3)
        model.weights.append(w[:, 0])
        model.intercepts.append(float(b[0]))
        x = np.column_stack([x, held_out])
    return model


def train(docs: DataFrame, labels: DataFrame, per_value: int = PER_VALUE) -> ToxicityModel:
    """Fit on at most ``per_value`` labelled documents of each kind."""
    return fitted(labelled_sample(docs, labels, "toxic", per_value, ["text"]), lambda t: fit(t["text"].combine_chunks(), t["label"].to_numpy()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, a probability for each category (``p_...``) and ``toxic``: whether the last one reaches one half.

    One row for each input row; a null or empty text has no features and is not toxic."""

    def run(batches):
        for batch, texts in slices(batches, "text"):
            p = model.predict(model.counts(texts)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in p.T), pa.array(p[:, -1] >= 0.5)],
                                             ["doc_id", *(f"p_{c}" for c in CATEGORIES), "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"p_{c} double" for c in CATEGORIES) + ", toxic boolean")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns as they were, without those whose text is toxic."""

    def run(batches):
        for batch, texts in slices(batches, "text"):
            yield batch.filter(pa.array(model.predict(model.counts(texts))[:, -1] < 0.5))

    return docs.mapInArrow(run, docs.schema)
