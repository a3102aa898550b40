"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: each weight has its own learning rate,
and the L1 term leaves most weights at exactly zero, so that the finished
model is a few thousand numbers which every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm import common, words

BITS = 20


def hashed_grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For each run of rows, its number of rows and the keys ``row << BITS | feature`` of all it contains.

    Features are words, pairs of neighbours, and pairs with one word between.
    Case and punctuation do not count.
    """
    data, offsets = words.text_bytes(pc.utf8_lower(texts))
    shift = words.U(64 - BITS)
    for i, j in words.chunks(offsets):
        hashes, rows, _ = words.word_hashes(data, offsets[i:j + 1], words.WORDLIKE)
        pair, skip = hashes[:-1] * words.U(3) + hashes[1:], hashes[:-2] * words.U(5) + hashes[2:]
        same_pair, same_skip = rows[:-1] == rows[1:], rows[:-2] == rows[2:]
        found = np.concatenate([hashes, words.mix(pair[same_pair]), words.mix(skip[same_skip])]) >> shift
        owner = np.concatenate([rows, rows[1:][same_pair], rows[2:][same_skip]])
        yield j - i, (owner << BITS) | found.astype(np.int64)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text; null and wordless texts have none."""
    for n, keys in hashed_grams(texts):
        keys = np.unique(keys)
        yield from np.split(keys & ((1 << BITS) - 1), np.searchsorted(keys >> BITS, np.arange(1, n)))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature number, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, np.float32)
        out[self.features] = self.weights
        return out


def logits(dense: np.ndarray, bias: float, texts: pa.Array) -> np.ndarray:
    """Sum of the weights of each text's distinct features, plus the bias."""
    out = []
    for n, keys in hashed_grams(texts):
        keys = np.unique(keys[np.flatnonzero(dense[keys & ((1 << BITS) - 1)])])
        out.append(np.bincount(keys >> BITS, dense[keys & ((1 << BITS) - 1)], n))
    return bias + np.concatenate(out or [np.zeros(0)])


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0,
               l2: float = 0.1, epochs: int = 3, seed: int = 7) -> ToxicityModel:
    """Logistic regression over sets of features by FTRL-proximal, one row at a time."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    share = min(max(float(np.mean(labels)) if len(labels) else 0.5, 1e-3), 1 - 1e-3)
    bias, bias_n = float(np.log(share / (1 - share))), 1.0

    def weights_of(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            i = rows[r]
            w = weights_of(i)
            p = 1 / (1 + np.exp(-min(max(bias + float(w.sum()), -35), 35)))
            g = p - labels[r]
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - sigma * w
            n[i] += g * g
            bias_n += g * g
            bias -= 0.1 * g / np.sqrt(bias_n)
    all_weights = weights_of(np.arange(1 << BITS))
    kept = np.flatnonzero(all_weights)
    return ToxicityModel(kept, all_weights[kept].astype(np.float32), bias)


def fit(labelled: DataFrame, text: str = "text", label: str = "y", key: str = "doc_id",
        max_rows: int = 12_000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled rows, chosen by a hash of ``key``.

    Rows without a label are left out; with no rows at all every text scores 0.5 or less.
    """
    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([x.astype(np.int32) for x in text_features(texts)], pa.list_(pa.int32()))

    rows = common.bounded_sample(labelled.filter(F.col(label).isNotNull()), key, max_rows)
    got = rows.select(features(F.col(text)).alias("f"), F.col(label).cast("double").alias("y"), F.xxhash64(text).alias("h")).toArrow()
    labels = got["y"].to_numpy()
    # Rows stay where they arrived: the lists may take most of the memory that Spark's driver has to spare.
    lists = [x for c in got["f"].chunks for x in np.split(c.flatten().to_numpy(), np.cumsum(c.value_lengths().to_numpy())[:-1])] if len(got) else []
    order = np.lexsort((labels, got["h"].to_numpy()))
    return train_ftrl([lists[i] for i in order], labels[order])


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability that the whole text is toxic; null and wordless texts get the bias alone."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value.dense(), shared.value.bias
        for batch in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(logits(weights, bias, batch), -35, 35))))

    return scores(text)


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns stay as they are."""
    name = common.fresh_name(docs, "toxicity")
    return docs.withColumn(name, score(model, F.col(text))).filter(F.col(name) < threshold).drop(name)
