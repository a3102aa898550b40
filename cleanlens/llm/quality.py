"""Document quality learned from preference pairs by a Bradley-Terry model.

Every pair of a good and a poor document says which of the two is preferred.
The model gives each document a strength, linear in its features, such that
the logistic function of the difference of strengths explains the preferences.
The strength at the quantile that parts good from poor is the cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm import common, words

#: Groups of bytes whose shares describe a text.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t", "line": b"\n\r", "stop": b".,;:", "mark": b"!?", "quote": b"'\"-()", "bar": b"|/\\_<>{}[]",
    "symbol": b"#$%&*+=@^~`", "wide": bytes(range(128, 256)),
}
CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _k, _members in enumerate(CLASSES.values()):
    CLASS_OF[np.frombuffer(_members, np.uint8)] = _k
FEATURES = len(CLASSES) + 1 + 7


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each whole text; null and empty texts get zeros.

    Shares of byte classes, then: word length, distinct share of words, share
    of words equal to the one before, words without letters or digits,
    distinct share of lines, words a line, and length.
    """
    data, offsets = words.text_bytes(texts)
    out = np.zeros((len(texts), FEATURES))
    k = len(CLASSES) + 1
    breaks = np.ones(256, bool)
    breaks[[0x0A, 0x0D]] = False
    for i, j in words.chunks(offsets):
        n, at = j - i, offsets[i:j + 1]
        size = np.maximum(np.diff(at), 1)
        row = np.repeat(np.arange(n), np.diff(at))
        counts = np.bincount(row * k + CLASS_OF[data[at[0]:at[-1]]], minlength=n * k).reshape(n, k)
        out[i:j, :k] = np.sqrt(counts / size[:, None])
        hashes, owner, spans = words.word_hashes(data, at, ~words.SPACES)
        plain, plain_owner, _ = words.word_hashes(data, at, words.WORDLIKE)
        total = np.maximum(np.bincount(owner, minlength=n), 1)
        per = lambda rows: np.bincount(rows, minlength=n) / total
        different = np.unique((owner.astype(words.U) << words.U(44)) | (hashes >> words.U(20)))
        lines, line_owner, _ = words.word_hashes(data, at, breaks)
        n_lines = np.maximum(np.bincount(line_owner, minlength=n), 1)
        own_lines = np.unique((line_owner.astype(words.U) << words.U(44)) | (lines >> words.U(20)))
        out[i:j, k:] = np.stack([
            np.log1p(np.bincount(owner, spans[:, 1] - spans[:, 0], n) / total),
            per((different >> words.U(44)).astype(np.int64)),
            per(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])]),
            np.bincount(plain_owner, minlength=n) / total,
            np.bincount((own_lines >> words.U(44)).astype(np.int64), minlength=n) / n_lines,
            np.log1p(total / n_lines), np.log1p(total)], 1)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Strength = weights * standardised features; ``cut`` parts good from poor."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def expanded(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -6, 6)
        return np.concatenate([x, x * x], 1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.expanded(features) @ self.weights - self.cut, -35, 35)))


def train_pairs(features: np.ndarray, labels: np.ndarray, pairs: int = 100_000, l2: float = 1.0, steps: int = 20,
                seed: int = 11) -> QualityModel:
    """Bradley-Terry strengths by Newton's method on ``pairs`` random (good, poor) pairs."""
    width = features.shape[1]
    mean = features.mean(0) if len(features) else np.zeros(width)
    spread = np.maximum(features.std(0), 1e-3) if len(features) else np.ones(width)
    model = QualityModel(mean, spread, np.zeros(2 * width), 0.0)
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(poor):
        return QualityModel(mean, spread, model.weights, -1.0 if len(good) else 1.0)
    x, pick = model.expanded(features), np.random.default_rng(seed)
    d = x[pick.choice(good, pairs)] - x[pick.choice(poor, pairs)]
    w = model.weights
    for _ in range(steps):
        miss = 1 / (1 + np.exp(np.clip(d @ w, -35, 35)))
        step = np.linalg.solve((d * (miss * (1 - miss))[:, None]).T @ d + l2 * np.eye(len(w)), d.T @ miss - l2 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(mean, spread, w, float(np.quantile(x @ w, np.mean(labels == 0))))


def fit(labelled: DataFrame, text: str = "text", label: str = "y", key: str = "doc_id",
        max_rows: int = 20_000) -> QualityModel:
    """Learn from at most ``max_rows`` labelled rows, chosen by a hash of ``key``; rows without a label are left out."""
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    rows = common.bounded_sample(labelled.filter(F.col(label).isNotNull()), key, max_rows)
    got = rows.select(features(F.col(text)).alias("f"), F.col(label).cast("double").alias("y"),
                      F.xxhash64(text).alias("h")).toArrow().sort_by([("h", "ascending"), ("y", "ascending")])
    flat = got["f"].combine_chunks().flatten().to_numpy() if len(got) else np.zeros(0)
    return train_pairs(flat.reshape(-1, FEATURES), got["y"].to_numpy())


def score(model: QualityModel, text: Column) -> Column:
    """0 to 1, higher for better documents; at 0.5 the strength equals the cut. Null counts as an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.scores(text_features(texts)))

    return scores(text)
