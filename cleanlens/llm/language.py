"""Language of a text by a small convolutional network over its bytes.

Filters of several widths run over fixed-length windows; the largest response
of each filter in a window goes into a softmax over the languages. A text's
answer joins the answers of all its windows.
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

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"


def windows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of rows: its number of rows, windows that cover the whole texts, and each window's row.

    Texts are lower-cased; the last window of a text is filled up with spaces.
    """
    data, offsets = words.text_bytes(pc.utf8_lower(texts))
    for i, j in words.chunks(offsets):
        at = offsets[i:j + 1] - offsets[i]
        count = -(-np.diff(at) // WINDOW)
        row = np.repeat(np.arange(j - i), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        out = np.full(len(row) * WINDOW, 32, np.uint8)
        target = np.repeat((np.cumsum(count) - count) * WINDOW - at[:-1], np.diff(at)) + np.arange(at[-1])
        out[target] = data[offsets[i]:offsets[j]]
        yield j - i, out.reshape(-1, WINDOW), row


@dataclass
class LanguageModel:
    """``filters[width]`` has a weight for each place, byte and filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, batch: np.ndarray, width: int) -> np.ndarray:
        span = WINDOW - width + 1
        total = self.filters[width][0].take(batch[:, :span], 0)
        for k in range(1, width):
            total += self.filters[width][k].take(batch[:, k:k + span], 0)
        return total

    def log_probabilities(self, batch: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self.responses(batch, w).max(1) for w in WIDTHS], 1)
        return log_softmax(np.tanh(pooled) @ self.weights + self.bias)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def train(batch: np.ndarray, answers: np.ndarray, languages: list[str], epochs: int = 6, size: int = 64,
          rate: float = 0.05, seed: int = 5) -> LanguageModel:
    """Stochastic gradient descent with a rate for each weight; languages count alike however many windows they have."""
    random, width = np.random.default_rng(seed), len(WIDTHS) * FILTERS
    model = LanguageModel(languages, {w: random.normal(0, 0.3 / np.sqrt(w), (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                          random.normal(0, 0.3, (width, len(languages))), np.zeros(len(languages)))
    seen = {w: np.full_like(f, 1e-3) for w, f in model.filters.items()}
    seen_weights = np.full_like(model.weights, 1e-3)
    weight = len(answers) / np.maximum(np.bincount(answers, minlength=len(languages)), 1) / max(len(languages), 1)
    filters = np.arange(FILTERS)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(batch)), max(1, len(batch) // size)):
            x, found, best = batch[rows], [], {}
            for w in WIDTHS:
                r = model.responses(x, w)
                best[w] = r.argmax(1)
                found.append(np.take_along_axis(r, best[w][:, None], 1)[:, 0])
            pooled = np.tanh(np.concatenate(found, 1))
            error = np.exp(log_softmax(pooled @ model.weights + model.bias))
            error[np.arange(len(rows)), answers[rows]] -= 1
            error *= (weight[answers[rows]] / len(rows))[:, None]
            back = (error @ model.weights.T) * (1 - pooled * pooled)
            step = pooled.T @ error
            seen_weights += step * step
            model.weights -= rate * step / np.sqrt(seen_weights)
            model.bias -= rate * error.sum(0)
            for k, w in enumerate(WIDTHS):
                mine = back[:, k * FILTERS:(k + 1) * FILTERS]
                for p in range(w):
                    grad = np.zeros((256, FILTERS))
                    np.add.at(grad, (np.take_along_axis(x, best[w] + p, 1), filters), mine)
                    seen[w][p] += grad * grad
                    model.filters[w][p] -= rate * grad / np.sqrt(seen[w][p])
    return model


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", max_rows: int = 6_000,
        least_rows: int = 500, windows_per_text: int = 4) -> LanguageModel:
    """Learn from about ``max_rows`` texts with a known language, a few random windows of each.

    Languages share these texts evenly, and each has ``least_rows`` at least if
    there are as many, so that rare languages are learned from tables of any size.
    """
    known = labelled.filter(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    rows = common.even_sample(known.select(key, text, F.col(language).cast("string").alias(language)), key, text, language, max_rows, least_rows)

    def chosen(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            done = 0
            for n, batch, row in windows(table[0]):
                keep = np.flatnonzero((batch > 64).mean(1) > 0.3)
                order = words.mix(batch[keep].astype(words.U) @ words.powers(words.BASE, WINDOW))
                keep, order = keep[np.argsort(order)], np.sort(order)
                keep = keep[np.argsort(row[keep], kind="stable")]
                first = np.searchsorted(row[keep], row[keep])
                keep = keep[np.arange(len(keep)) - first < windows_per_text]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in batch[keep]], pa.binary()),
                                                  table[1].take(pa.array(row[keep] + done))], ["bytes", "lang"])
                done += n

    got = rows.select(text, language).mapInArrow(chosen, "bytes binary, lang string").toArrow()
    got = got.sort_by([("bytes", "ascending"), ("lang", "ascending")])
    languages = sorted(set(got["lang"].to_pylist()))
    answers = np.searchsorted(languages, got["lang"].to_pylist()) if languages else np.zeros(0, int)
    batch = np.frombuffer(b"".join(got["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(batch, np.asarray(answers, int), languages)


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (its probability) for the whole text.

    Null, and texts without a letter, are ``und`` with score 0; so is everything when no language was learned.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def answers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            langs, scores = [np.zeros(0, object)], [np.zeros(0)]
            for n, batch, row in windows(texts):
                total, parts = np.zeros((n, max(len(model.languages), 1))), np.maximum(np.bincount(row, minlength=n), 1)
                for k in range(0, len(batch) if model.languages else 0, 64):
                    found = model.log_probabilities(batch[k:k + 64])
                    np.add.at(total, row[k:k + 64], found)
                share = np.exp(log_softmax(total / np.sqrt(parts)[:, None]))
                best = share.argmax(1) if model.languages else np.full(n, -1)
                langs.append(names[best])
                scores.append(share.max(1) if model.languages else np.zeros(n))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), answers(text)).otherwise(nothing)
