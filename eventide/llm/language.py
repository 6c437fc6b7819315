"""Language identification with error-correcting output codes.

Every language gets a codeword.  For each bit a linear classifier over byte n-grams tells the
languages with a one from those with a zero.  A text gets the language whose codeword has the
least loss, where each bit counts by how well it was predicted for that language in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.linear import fit_logistic
from eventide.llm.samples import TRAIN_CHARS, fitted
from eventide.llm.texts import LOWER, WORD_BYTE, Texts, pieces, slices

BUCKETS = 4_096
PER_LANGUAGE = 1_500
#: Rows of all languages together; with many languages, each gets fewer.
ALL_ROWS = 12_000
#: A text is ambiguous when the best language has less than this probability.
SURE = 0.75
UNKNOWN = "und"


def ngram_shares(texts: Texts) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams; anything but letters counts as one space."""
    data = np.where(WORD_BYTE[texts.data] & ~((texts.data >= 48) & (texts.data <= 57)), LOWER[texts.data], 32).astype(np.uint32)
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    if len(data) > 2:
        hashed = (((data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))) * np.uint32(0x27D4EB2F)) >> np.uint32(20)
        hashed = hashed.astype(np.int64)
        for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:] - 2, strict=True)):
            if b > a:
                counts[i] = np.bincount(hashed[a:b], minlength=BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Rows of -1 and 1: every split of the languages for up to six, else the random code with the widest gap."""
    if n <= 6:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    random, best, widest = np.random.RandomState(seed), None, -1
    for _ in range(50):
        code = random.choice([-1.0, 1.0], (n, int(10 * np.ceil(np.log2(n)))))
        gap = ((code.shape[1] - code @ code.T) / 2 + np.eye(n) * 1e9).min()
        if gap > widest:
            best, widest = code, gap
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    trust: np.ndarray  # by language and bit; rows add up to one
    weights: np.ndarray
    intercepts: np.ndarray

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language from its weighted logistic loss over the bits."""
        margins = np.clip(x @ self.weights + self.intercepts, -20, 20)
        loss = np.stack([(np.logaddexp(0, -margins * c) * t).sum(1) for c, t in zip(self.code, self.trust, strict=True)], 1)
        p = np.exp(-(loss - loss.min(1, keepdims=True)) * 2)
        return p / p.sum(1, keepdims=True)


def fit(texts: pa.Array, languages: list[str]) -> LanguageModel | None:
    """Train on texts of known language; None without any."""
    names = sorted(set(languages))
    if not names:
        return None
    x, at = np.vstack([ngram_shares(t) for t in pieces(texts)]), np.searchsorted(names, languages)
    code = codewords(len(names))
    weight = 1 / np.bincount(at, minlength=len(names))[at]
    w, b = fit_logistic(x, code[at] > 0, weight, l2=1e-5, steps=250)
    right = np.sign(x @ w + b) == code[at]
    trust = np.stack([right[at == k].mean(0) for k in range(len(names))]) + 1e-3
    return LanguageModel(names, code, trust / trust.sum(1, keepdims=True), w, b)


def train(docs: DataFrame, per_language: int = PER_LANGUAGE, all_rows: int = ALL_ROWS) -> LanguageModel | None:
    """Fit on at most ``per_language`` rows for each value of ``lang``, and about ``all_rows`` in all; every language has some."""
    known = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, TRAIN_CHARS)).select("lang", "text", F.xxhash64("doc_id").alias("key"))
    counts = known.groupBy("lang").count()
    languages = counts.count()
    most = max(1, min(per_language, all_rows // max(1, languages)))
    # about half as many again as needed, by a hash of the id; the rank makes the bound exact
    share = counts.select("lang", (F.lit(1_500_000 * most + 20_000_000) / F.col("count")).alias("share"))
    near = known.join(F.broadcast(share), "lang").where(F.pmod("key", F.lit(1_000_000)) < F.col("share"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key", "text"))
    sample = near.withColumn("rank", rank).where(F.col("rank") <= most).orderBy("lang", "rank").select("lang", "text")
    return fitted(sample, lambda t: fit(t["text"].combine_chunks(), t["lang"].to_pylist()))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (probability of that language) and ``ambiguous``, for each row.

    Texts that are null or have no letter get ``und`` with score 0, as all do without a model."""

    def run(batches):
        for batch, texts in slices(batches, "text"):
            written = np.array([t is not None and any(map(str.isalpha, t)) for t in batch.column("text").to_pylist()], dtype=bool)
            if model is None:
                names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            else:
                p = model.decode(ngram_shares(texts))
                names = np.where(written, np.array(model.languages, object)[p.argmax(1)], UNKNOWN)
                score = np.where(written, p.max(1), 0.0).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(score < SURE)],
                                             ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
