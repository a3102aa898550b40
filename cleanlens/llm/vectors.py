"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random rotations, each made of three sign flips and fast
Hadamard transforms; the axis it then lies closest to, with its sign, is a hash. Two hashes
make a bucket. Each table also files a vector under its two next best buckets.
Vectors that share a bucket are compared by cosine. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanlens.llm import common, words
from cleanlens.operators.components import connected_components

TABLES = 8
KEYS = 3
#: Larger buckets are cut into blocks of about this many vectors, and every two blocks meet in a task.
BLOCK = 1000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of rows whose length is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def closest_axes(x: np.ndarray, seed: int) -> np.ndarray:
    """The closest and the second closest signed axis of each row after rotation ``seed``."""
    for turn in range(3):
        x = hadamard(x * np.random.default_rng([seed, turn]).choice([-1.0, 1.0], x.shape[1]))
    best = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
    return best * 2 + (np.take_along_axis(x, best, 1) < 0)


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """``TABLES * KEYS`` bucket keys for each row; rows of different length never share one."""
    width = max(2, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x / np.linalg.norm(x, axis=1, keepdims=True), ((0, 0), (0, width - x.shape[1])))
    out = []
    for t in range(TABLES):
        a, b = closest_axes(x, 2 * t), closest_axes(x, 2 * t + 1)
        for i, j in ((0, 0), (1, 0), (0, 1)):
            out.append(((x.shape[1] * TABLES + t) * 2 * width + a[:, i]) * 2 * width + b[:, j])
    return words.mix(np.stack(out, 1).astype(words.U) + words.U((x.shape[1]) << 48)).view(np.int64)


def hashed(vectors: DataFrame) -> DataFrame:
    """``no, vector, keys`` for rows of ``no, embedding``; ``vector`` holds doubles as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths = batch["embedding"], batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                mine = pa.array(np.flatnonzero(lengths == length))
                x = rows.take(mine).flatten().to_numpy().astype(float).reshape(-1, length)
                x = x / np.abs(x).max(1, keepdims=True)
                keys = bucket_keys(x)
                yield pa.RecordBatch.from_arrays([
                    batch["no"].take(mine), pa.array([v.tobytes() for v in x], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * TABLES * KEYS), pa.array(keys.ravel()))],
                    ["no", "vector", "keys"])

    return vectors.select("no", "embedding").mapInArrow(run, "no long, vector binary, keys array<long>")


def lowest_linked(near: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each vertex of an adjacency matrix, the smallest number in its component."""
    while True:
        lower = np.minimum(numbers, np.where(near, numbers[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == numbers).all():
            return numbers
        numbers = lower


def compared(members: DataFrame, threshold: float) -> DataFrame:
    """Links within groups of ``label, bucket, block``: ``no, linked, low`` summed up for each vector and group.

    ``linked`` counts the original vectors that this one is linked to, each pair only in the
    first bucket that it shares; ``low`` is the smallest number it is connected to here.
    """
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            rows = batch if held is None else pa.concat_batches([held, batch])
            start = edges(rows)
            if len(start) > 1:
                yield from judge(rows.slice(0, start[-1]), start[:-1])
            held = rows.slice(start[-1])
        if held is not None:
            yield from judge(held, np.zeros(1, int))

    def edges(rows: pa.RecordBatch) -> np.ndarray:
        key = np.stack([rows[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("group", "bucket", "left", "right")])
        return np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(0)])

    def judge(rows: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        numbers, copies = rows["no"].to_numpy(), rows["n"].to_numpy()
        keys = rows["keys"].flatten().to_numpy().reshape(-1, TABLES, KEYS)
        bucket, block = rows["bucket"].to_numpy(), rows["block"].to_numpy()
        cross = rows["left"].to_numpy() != rows["right"].to_numpy()
        vectors, out = rows["vector"].to_pylist(), [[], [], []]
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            x = np.frombuffer(b"".join(vectors[a:b]), float).reshape(b - a, -1)
            x = x / np.sqrt((x * x).sum(1, keepdims=True))
            near = x @ x.T >= threshold
            np.fill_diagonal(near, False)
            if cross[a]:
                near &= block[a:b, None] != block[None, a:b]
            i, j = np.nonzero(near)
            if not len(i):
                continue
            first = np.ones(len(i), bool)
            table = int(np.flatnonzero((keys[a] == bucket[a]).any(1))[0])
            for p in range(0, len(i), 100_000):
                ki, kj = keys[a + i[p:p + 100_000], :table + 1], keys[a + j[p:p + 100_000], :table + 1]
                same = ki[..., :, None] == kj[..., None, :]
                same[:, table] &= (ki[:, table] < bucket[a])[:, :, None]
                first[p:p + 100_000] = ~same.any((1, 2, 3))
            linked = np.bincount(i[first], copies[a + j[first]], b - a)
            touched = np.unique(i)
            out[0].append(numbers[a + touched])
            out[1].append(linked[touched].astype(np.int64))
            out[2].append(lowest_linked(near, numbers[a:b])[touched])
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["no", "linked", "low"])

    keyed = ["group", "bucket", "left", "right"]
    return members.repartition(*keyed).sortWithinPartitions(*keyed).mapInArrow(groups, "no long, linked long, low long")


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", embedding: str = "embedding",
                   label: str = "label") -> DataFrame:
    """``key, n_links, component_id, kept``: one row for each row of ``vectors``.

    Rows are linked if their labels are equal and their cosine is at least
    ``threshold``. Null labels, and vectors that are null, empty, zero or hold null
    or non-finite numbers, have no links. ``component_id`` is the smallest ``key`` that links
    lead to; ``kept`` says that it is the row's own.
    """
    value = F.col("embedding")
    sound = value.isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("key"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    rows = rows.withColumn("embedding", F.when(sound, value))
    different = rows.filter("embedding is not null").groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first"))
    different = common.with_row_id(different, "no", "near-vectors")
    hashes = common.written(hashed(different).join(different.select("no", "n", F.xxhash64("label").alias("group")), "no"), "near-vectors")
    filed = hashes.select("no", "group", F.explode(F.array_distinct("keys")).alias("bucket"))
    shared = filed.groupBy("group", "bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = filed.join(shared, ["group", "bucket"]).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("no", "bucket"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = placed.select("no", "group", "bucket", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    found = common.written(compared(members.join(hashes.drop("group"), "no"), threshold), "near-vectors")
    component = connected_components(found.filter("no != low").select(F.col("no").alias("src"), F.col("low").alias("dst")))
    counts = found.groupBy("no").agg(F.sum("linked").alias("linked"))
    placed = different.join(counts, "no", "left").join(component, F.col("no") == F.col("vertex"), "left").withColumn(
        "component", F.coalesce("component", "no"))
    lowest = placed.groupBy("component").agg(F.min("first").alias("lowest"))
    groups = placed.join(lowest, "component").select("label", "embedding", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("links"), "lowest")
    out = rows.join(groups, ["label", "embedding"], "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("links").isNull(), F.col("key")).otherwise(F.col("lowest")).alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
