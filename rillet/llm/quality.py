"""Document quality from gated attention over passages (multiple-instance learning).

Every passage of a document is encoded; a small network learns from document labels
alone how much each passage counts, and scores the weighted sum of the passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import text_batches
from rillet.llm.hashing import NOT_SPACE, word_spans
from rillet.llm.samples import labelled_sample

PASSAGE_WORDS = 150
#: Kinds of bytes whose shares describe a passage.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?'\"()-", b"!", b"|",
         b"#$%&*+/<=>@[\\]^_`{}~", b"\n", b" \t\r", bytes(range(128, 256))]
_KIND = np.full(256, len(KINDS))
for _n, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _n
WIDTH = len(KINDS) + 1 + 6


def encode_passages(text: bytes) -> np.ndarray:
    """A row of ``WIDTH`` features for every 150 words; one row of zeros for a text without words."""
    words, starts, ends = word_spans(text, NOT_SPACE)
    if not len(words):
        return np.zeros((1, WIDTH), np.float32)
    first = np.arange(0, len(words), PASSAGE_WORDS)
    count = np.diff(np.append(first, len(words)))
    passages = len(first)
    bounds = np.append(starts[first], ends[-1])
    size = np.diff(bounds)
    kind = _KIND[np.frombuffer(text, np.uint8)[bounds[0]:bounds[-1]]]
    in_passage = np.repeat(np.arange(passages), size)
    shares = np.bincount(in_passage * (len(KINDS) + 1) + kind, minlength=passages * (len(KINDS) + 1))
    shares = shares.reshape(passages, -1) / size[:, None]
    length = (ends - starts).astype(float)
    mean = np.add.reduceat(length, first) / count
    spread = np.sqrt(np.maximum(np.add.reduceat(length ** 2, first) / count - mean ** 2, 0))
    again = np.append(False, words[1:] == words[:-1]).astype(float)
    of_word = np.repeat(np.arange(passages), count)
    pairs = np.unique(np.column_stack([of_word.astype(np.uint64), words]), axis=0)[:, 0]
    distinct = np.bincount(pairs.astype(np.int64), minlength=passages) / count
    marked = np.isin(np.frombuffer(text, np.uint8)[ends - 1], list(b"!#$%&*|@")).astype(float)
    return np.column_stack([
        shares, mean / 10, spread / 10, np.add.reduceat(again, first) / count, distinct,
        np.add.reduceat(marked, first) / count, np.log1p(count) / 5]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention pooling (tanh gate times sigmoid gate) and a logistic output."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, hidden: int = 24, gate: int = 12):
        rng = np.random.default_rng(3)
        weight = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.scale = mean, scale
        self.p = {"encode": weight(len(mean), hidden), "encode0": np.zeros(hidden), "tanh": weight(hidden, gate),
                  "sigmoid": weight(hidden, gate), "attend": weight(gate), "out": weight(hidden), "out0": np.zeros(1)}

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages start at rows ``first``, with the steps in between."""
        p, counts = self.p, np.diff(np.append(first, len(x)))
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["encode"] + p["encode0"])
        t, s = np.tanh(h @ p["tanh"]), _sigmoid(h @ p["sigmoid"])
        level = (t * s) @ p["attend"]
        level = np.exp(level - np.repeat(np.maximum.reduceat(level, first), counts))
        a = level / np.repeat(np.add.reduceat(level, first), counts)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "counts": counts,
                "score": _sigmoid(z @ p["out"] + p["out0"])}

    def slopes(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss in every parameter."""
        p, f = self.p, self.forward(x, first)
        d = (f["score"] - y) / len(y)
        dz = np.repeat(d, f["counts"])[:, None] * p["out"]
        da = (f["h"] * dz).sum(1)
        dlevel = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first), f["counts"]))
        dgate = dlevel[:, None] * p["attend"]
        dt, ds = dgate * f["s"] * (1 - f["t"] ** 2), dgate * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["a"][:, None] * dz + dt @ p["tanh"].T + ds @ p["sigmoid"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "encode0": dh.sum(0), "tanh": f["h"].T @ dt, "sigmoid": f["h"].T @ ds,
                "attend": (f["t"] * f["s"]).T @ dlevel, "out": f["z"].T @ d, "out0": d.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 256,
            rate: float = 0.005, decay: float = 1e-4) -> AttentionModel:
        """Adam over shuffled batches of documents."""
        rng = np.random.default_rng(5)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v2 = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(bags), batch):
                rows = order[at:at + batch]
                chosen = [bags[i] for i in rows]
                first = np.cumsum([0, *map(len, chosen[:-1])])
                step += 1
                for k, g in self.slopes(np.concatenate(chosen), first, labels[rows]).items():
                    g = g + decay * self.p[k]
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v2[k] = 0.999 * v2[k] + 0.001 * g ** 2
                    move = m[k] / (1 - 0.9 ** step) / (np.sqrt(v2[k] / (1 - 0.999 ** step)) + 1e-8)
                    self.p[k] = self.p[k] - rate * (1 - epoch / epochs) * move
        return self

    def score(self, passages: np.ndarray) -> float:
        return float(self.forward(passages, np.zeros(1, np.int64))["score"][0])


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = 12_000,
                  id_col: str = "doc_id", text_col: str = "text") -> AttentionModel:
    """Fit the model on about ``rows`` labelled documents; rows with a null label are left out.

    Without labelled rows the model scores by its starting weights.
    """
    @F.arrow_udf("binary")
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array([encode_passages(t.as_py() or b"").tobytes() for t in texts], pa.binary())

    known = labels.select(id_col, F.col(label_col).alias("label")).dropna()
    sample = labelled_sample(docs.select(id_col, text_col), known, passages(F.col(f"`{text_col}`").cast("binary")), rows, id_col)
    found = sample.select("features", "label").orderBy(F.xxhash64("features")).collect()
    bags = [np.frombuffer(r.features, np.float32).reshape(-1, WIDTH) for r in found]
    if not bags:
        return AttentionModel(np.zeros(WIDTH), np.ones(WIDTH))
    rows_all = np.concatenate(bags)
    model = AttentionModel(rows_all.mean(0), rows_all.std(0) + 1e-3)
    return model.fit(bags, np.array([r.label for r in found], float))


def score_quality(model: AttentionModel, docs: DataFrame, text: Column | None = None, score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1.

    A null text scores as an empty one. Repeated rows score alike, and an empty table stays
    empty. Other columns pass through; one that is called ``score_col`` gives way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(encode_passages(t.as_py() or b"")) for t in texts], pa.float64())

    return text_batches(docs).withColumn(score_col, score((F.col("text") if text is None else text).cast("binary")))
