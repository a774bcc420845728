"""Toxicity scores from a chain of linear classifiers.

Categories are predicted in order. Each model sees the text's character sequences
and the probabilities of the categories before it. In training, those
probabilities are out-of-fold predictions, so a later model meets the same
uncertainty that it meets on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import text_batches
from rillet.llm.columns import free_name
from rillet.llm.samples import labelled_sample

BITS, GRAM = 20, 5
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def grams(text: bytes) -> np.ndarray:
    """Bucket of every run of five bytes of the lower-cased text, letters only."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b"    ", np.uint8)
    n = len(data) - GRAM + 1
    key = np.zeros(n, np.uint64)
    for i in range(GRAM):
        key = (key << np.uint64(8)) | data[i:i + n]
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights and a last intercept of a ridge-penalised logistic regression (accelerated gradient)."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    rate = 4 / (np.einsum("ij,ij->i", x, x).mean() + 4 * penalty)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slope = x.T @ (_sigmoid(x @ ahead) - y) / len(y) + penalty * np.append(ahead[:-1], 0).astype(x.dtype)
        before, weights = weights, ahead - rate * slope
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


@dataclass
class Chain:
    """A fitted chain: the selected buckets and one weight vector per category."""

    columns: np.ndarray  # bucket -> feature column, or -1
    weights: list[np.ndarray]

    def features(self, text: bytes) -> np.ndarray:
        held = np.unique(self.columns[grams(text)])
        return held[held >= 0]

    def score(self, text: bytes) -> list[float]:
        """Probability of each category, in chain order."""
        held, found = self.features(text), []
        for w in self.weights:
            size = len(w) - len(found) - 1
            found.append(float(_sigmoid(w[held].sum() + np.dot(w[size:-1], found) + w[-1])))
        return found


def select_columns(bags: list[np.ndarray], targets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` buckets that separate some category best, by the chi-square statistic."""
    best = np.zeros(1 << BITS)
    total = np.zeros(1 << BITS)
    for bag in bags:
        total[bag] += 1
    for target in targets.T:
        inside = np.zeros(1 << BITS)
        for i in np.flatnonzero(target):
            inside[bags[i]] += 1
        share = target.mean()
        expected = total * share
        best = np.maximum(best, (inside - expected) ** 2 / np.maximum(expected * (1 - share), 1))
    best[total < 3] = 0
    columns = np.full(1 << BITS, -1, np.int32)
    chosen = np.argsort(-best, kind="stable")[:size]
    columns[chosen] = np.arange(size)
    return columns


def fit_chain(bags: list[np.ndarray], targets: np.ndarray, size: int = 1024, folds: int = 3) -> Chain:
    """Fit one model per column of ``targets``, feeding out-of-fold probabilities onward."""
    columns = select_columns(bags, targets, size)
    x = np.zeros((len(bags), size), np.float32)
    for i, bag in enumerate(bags):
        held = columns[bag]
        x[i, held[held >= 0]] = 1
    fold, weights = np.arange(len(bags)) % folds, []
    for target in targets.T.astype(np.float32):
        weights.append(fit_logistic(x, target).astype(float))
        held_out = np.zeros(len(bags), np.float32)
        for k in range(folds if len(bags) > 1 else 0):  # a single row leaves nothing to train on
            w = fit_logistic(x[fold != k], target[fold != k])
            held_out[fold == k] = _sigmoid(x[fold == k] @ w[:-1] + w[-1])
        x = np.column_stack([x, held_out])
    return Chain(columns, weights)


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = 8_000,
                id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit a chain on about ``rows`` labelled documents.

    ``labels`` has the id and a 0/1 column per category; rows with a null label are
    left out. Without any labelled row every score is one half.
    """
    @F.arrow_udf("binary")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(grams(t.as_py() or b"")).tobytes() for t in texts], pa.binary())

    known = labels.select(id_col, *categories).dropna()
    sample = labelled_sample(docs.select(id_col, text_col), known, buckets(F.col(f"`{text_col}`").cast("binary")), rows, id_col)
    found = sample.select("features", *categories).orderBy(F.xxhash64("features")).collect()
    if not found:
        return Chain(np.full(1 << BITS, -1, np.int32), [np.zeros(1 + n) for n in range(len(categories))])
    return fit_chain([np.frombuffer(r.features, np.int32) for r in found],
                     np.array([[r[c] for c in categories] for r in found], float))


def score_toxicity(docs: DataFrame, chain: Chain, categories: list[str], text_col: str = "text") -> DataFrame:
    """``docs`` with a ``p_<category>`` column for each category.

    A null text scores as an empty one. Repeated rows score alike, and an empty table stays
    empty. Other columns pass through; those called like a result give way.
    """
    scores = free_name(docs, "_scores")
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    scored = text_batches(docs).withColumn(scores, score(F.col(f"`{text_col}`").cast("binary")))
    return scored.withColumns({f"p_{c}": F.col(scores)[i] for i, c in enumerate(categories)}).drop(scores)
