"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A shingle that occurs n times weighs 1 + ln n. Each shingle sends out arrivals
of a Poisson process at the rate of its weight, every arrival to a random
register; a register keeps the shingle that reached it first. Two documents
then agree in a register with the probability Jaccard similarity of their
shingles. Once all registers are filled, shingles whose next arrival comes too
late for any register stop early.

Documents that agree in a band of registers are candidates. In each bucket all
members are first compared with two of them: the one that has most company in all
its buckets, which is the original of a family of edited copies, and a random one,
another in each band. That joins most families. Where a bucket still holds several
classes, members of different classes are then compared in blocks.
Similarity is always computed exactly from the texts before a pair counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanlens.llm import common, words
from cleanlens.operators.components import connected_components

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
#: Pairs whose registers agree in fewer places are left out before texts are read: four standard errors below the threshold.
LEAST_AGREEMENT = int(REGISTERS * THRESHOLD - 4 * np.sqrt(REGISTERS * THRESHOLD * (1 - THRESHOLD)))
#: Members of one bucket that a task compares with as many others at a time.
BLOCK = 1000
#: No block has many more bytes of text than this.
BLOCK_BYTES = 1 << 23
U = words.U


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: row, hash and weight, sorted by row; fewer than five words make one shingle."""
    hashes, rows, _ = words.word_hashes(data, offsets, ~words.SPACES)
    grams, first = words.gram_hashes(hashes, rows, SHINGLE)
    owner = rows[first]
    count = np.bincount(rows, minlength=len(offsets) - 1)
    short = np.flatnonzero((count[rows] < SHINGLE)) if len(rows) else rows
    if len(short):
        starts = np.flatnonzero(np.r_[True, rows[short][1:] != rows[short][:-1]])
        place = np.arange(len(short)) - np.repeat(starts, np.diff(np.r_[starts, len(short)]))
        grams = np.r_[grams, words.mix(np.add.reduceat(hashes[short] * words.powers(words.BASE, SHINGLE)[place], starts))]
        owner = np.r_[owner, rows[short][starts]]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])]) if len(grams) else np.zeros(0, int)
    return owner[new], grams[new], 1 + np.log(np.diff(np.r_[new, len(grams)]))


def signatures(rows: np.ndarray, grams: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash registers of ``n`` rows; rows without shingles get zeros."""
    out = np.zeros(n * REGISTERS, U)
    earliest = np.full(n * REGISTERS, np.inf)
    size = np.bincount(rows, minlength=n)
    single = size[rows] == 1
    out.reshape(n, REGISTERS)[rows[single]] = grams[single][:, None]
    live = np.flatnonzero(~single)
    time, turn = np.zeros(len(live)), 0
    while len(live):
        turn += 1
        draw = words.mix(grams[live] + U(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> U(11)).astype(np.float64) + 1) * 2.0 ** -53) / weights[live]
        place = rows[live] * REGISTERS + (words.mix(draw) % U(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        out[place[won]] = grams[live[won]]
        late = earliest.reshape(n, REGISTERS).max(1)
        stay = time < late[rows[live]]
        live, time = live[stay], time[stay]
    return out.reshape(n, REGISTERS)


def sketches(docs: DataFrame) -> DataFrame:
    """``text_id, buckets, registers, bytes`` for rows of ``text_id, text``: one bucket key a band, a byte of each register, and the text's length."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = words.text_bytes(batch[1])
            for i, j in words.chunks(at):
                rows, grams, weights = shingles(data, at[i:j + 1])
                found = signatures(rows, grams, weights, j - i)
                keys = found.reshape(-1, BANDS, ROWS) @ words.powers(words.BASE, ROWS) + np.arange(BANDS, dtype=U)
                keys = words.mix(keys).view(np.int64)
                filled = np.bincount(rows, minlength=j - i) > 0
                ends = np.r_[0, np.cumsum(filled * BANDS)].astype(np.int32)
                low = (words.mix(found) & U(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch[0].slice(i, j - i), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].ravel())),
                    pa.array([x.tobytes() for x in low], pa.binary()), pa.array(np.diff(at[i:j + 1]))], ["text_id", "buckets", "registers", "bytes"])

    return docs.select("text_id", "text").mapInArrow(sketch, "text_id string, buckets array<long>, registers binary, bytes long")


def set_similarity(ga: np.ndarray, wa: np.ndarray, gb: np.ndarray, wb: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two sets of shingles with their weights."""
    both, ia, ib = np.intersect1d(ga, gb, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    xa, xb = np.r_[wa, np.zeros(len(gb) - len(both))], np.r_[np.zeros(len(ga)), np.delete(wb, ib)]
    xb[ia] = wb[ib]
    kinds, number = np.unique(np.stack([wa[ia], wb[ib]]), axis=1, return_counts=True)
    return sum(n / np.maximum(xa / p, xb / q).sum() for (p, q), n in zip(kinds.T, number))


def similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Exact probability Jaccard similarity of the texts in the same place of two columns."""
    out, known = np.zeros(len(a)), {}

    def weighted(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = data[at[0]:at[1]].tobytes()
        if text not in known:
            known[text] = shingles(data, at)[1:]
        return known[text]

    (da, aa), (db, ab) = words.text_bytes(a), words.text_bytes(b)
    for i in range(len(a)):
        out[i] = set_similarity(*weighted(da, aa[i:i + 2]), *weighted(db, ab[i:i + 2]))
    return out


class WeightedSets:
    """The shingles of several texts, for comparing one with many."""

    def __init__(self, texts: pa.Array):
        data, at = words.text_bytes(texts)
        rows, self.grams, self.weights = shingles(data, at)
        self.ends = np.searchsorted(rows, np.arange(len(texts) + 1))
        kinds, self.numbers = np.unique(self.grams, return_inverse=True)
        self.own = np.zeros(len(kinds))
        self.total = np.bincount(rows, self.weights, len(texts))

    def set(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.ends[i], self.ends[i + 1])
        return self.grams[span], self.weights[span]

    def most_alike(self, i: int, others: np.ndarray) -> np.ndarray:
        """At least the similarity of text ``i`` to each of ``others``; equal to it where no shingle repeats.

        A shared shingle adds at most its larger weight over the sum of the larger weights of all shingles.
        """
        sizes = self.ends[others + 1] - self.ends[others]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.ends[others] - starts, sizes) + np.arange(sizes.sum())
        mine = slice(self.ends[i], self.ends[i + 1])
        self.own[self.numbers[mine]] = self.weights[mine]
        own, weights = self.own[self.numbers[at]], self.weights[at]
        self.own[self.numbers[mine]] = 0
        shared = np.add.reduceat(np.minimum(own, weights), starts)
        return np.add.reduceat(np.where(own > 0, np.maximum(own, weights), 0), starts) / (self.total[i] + self.total[others] - shared)


def bucket_members(sketched: DataFrame) -> DataFrame:
    """``bucket, no, n`` for buckets with ``n`` > 1 members."""
    members = sketched.select("no", F.explode("buckets").alias("bucket"))
    shared = common.written(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "near-duplicates")
    return common.written(members.join(shared, "bucket"), "near-duplicates")


def centre_pairs(members: DataFrame, sketched: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of a bucket's members and its two centres whose registers agree often enough."""
    @F.pandas_udf("int")
    def agreement(x: pd.Series, y: pd.Series) -> pd.Series:
        flat = [np.frombuffer(b"".join(s), np.uint8).reshape(-1, REGISTERS) for s in (x, y)]
        return pd.Series((flat[0] == flat[1]).sum(1).astype(np.int32))

    company = members.groupBy("no").agg(F.sum("n").alias("company"))
    centres = members.join(company, "no").groupBy("bucket").agg(
        F.max(F.struct("company", "no"))["no"].alias("most"), F.min(F.struct(F.xxhash64("bucket", "no"), "no"))["no"].alias("any"))
    pairs = members.join(common.written(centres, "near-duplicates"), "bucket").select("no", F.explode(F.array_distinct(F.array("most", "any"))).alias("centre"))
    pairs = pairs.filter("no != centre").select(F.least("no", "centre").alias("a"), F.greatest("no", "centre").alias("b")).distinct()
    registers = lambda side: sketched.select(F.col("no").alias(side), F.col("registers").alias(f"registers_{side}"))
    return pairs.join(registers("a"), "a").join(registers("b"), "b").filter(
        agreement("registers_a", "registers_b") >= LEAST_AGREEMENT).select("a", "b")


def remaining_links(members: DataFrame, sketched: DataFrame, texts: DataFrame, parts: DataFrame, threshold: float) -> DataFrame:
    """Links ``src, dst`` between different ``parts`` (``no, part, bytes``) with texts that are alike and share a bucket.

    Members outside a bucket's largest part meet all others, block by block, so
    that no task holds more than two blocks. Texts are compared inside the blocks,
    by the first bucket that they share. Two parts that are joined in a block are not compared again there.
    """
    def compare(group: pa.Table) -> pa.Table:
        no, part, block = (group[c].to_numpy().copy() for c in ("no", "part", "block"))
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        keys = group["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        low, high, bucket = (group[c][0].as_py() for c in ("low", "high", "bucket"))
        sets, joined = WeightedSets(group["text"]), part.copy()
        src, dst = [], []
        for i in np.flatnonzero(block == low):
            other = np.flatnonzero((block == high) & (joined != joined[i]) & ((low < high) | (no > no[i])))
            other = other[(registers[other] == registers[i]).sum(1) >= LEAST_AGREEMENT]
            other = other[keys[i][(keys[other] == keys[i]).argmax(1)] == bucket]
            if not len(other):
                continue
            for j in other[sets.most_alike(i, other) >= threshold - 1e-9]:
                if joined[i] != joined[j] and set_similarity(*sets.set(i), *sets.set(j)) >= threshold - 1e-12:
                    joined[joined == joined[j]] = joined[i]
                    src.append(part[i])
                    dst.append(part[j])
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    placed = common.written(members.join(parts, "no"), "near-duplicates")
    sizes = placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("size"), F.sum("bytes").alias("bytes")).groupBy("bucket").agg(
        F.max(F.struct("size", "part", "bytes")).alias("main"), F.sum("size").alias("total"), F.sum("bytes").alias("bytes"))
    mixed = common.written(sizes.filter("main.size < total").withColumnRenamed("bytes", "all_bytes"), "near-duplicates")
    blocks = lambda size, length: F.ceil(F.greatest(size / BLOCK, length / BLOCK_BYTES)).cast("int")
    whole, stray = blocks(F.col("total"), F.col("all_bytes")) <= 1, F.col("part") != F.col("main.part")
    strays = F.when(whole, 1).otherwise(blocks(F.col("total") - F.col("main.size"), F.col("all_bytes") - F.col("main.bytes")))
    others = F.when(whole, 0).otherwise(blocks(F.col("main.size"), F.col("main.bytes")))
    spread = lambda number: F.pmod(F.xxhash64("no"), number).cast("int")
    dealt = placed.join(mixed, "bucket").select(
        "bucket", "no", "part", F.when(whole | stray, spread(strays)).otherwise(strays + spread(F.greatest(others, F.lit(1)))).alias("block"),
        F.explode(F.sequence(F.lit(0), F.when(stray, strays + others).otherwise(strays) - 1)).alias("partner"))
    dealt = dealt.select("bucket", "no", "part", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    dealt = common.written(dealt, "near-duplicates")
    needed = sketched.join(dealt.select("no").distinct(), "no").select("no", "text_id", "buckets", "registers")
    known = common.written(texts.join(needed, "text_id").dropDuplicates(["no"]).select("no", "buckets", "registers", "text"), "near-duplicates")
    return dealt.join(known, "no").groupBy("bucket", "low", "high").applyInArrow(compare, "src long, dst long")


def links(docs: DataFrame, sketched: DataFrame, pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Those of ``pairs`` (``a, b``, by ``no``) whose texts are alike."""
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = similarity(batch["x"], batch["y"]) >= threshold - 1e-12
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(keep)), batch["b"].filter(pa.array(keep))], ["a", "b"])

    pairs = common.written(pairs, "near-duplicates")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("no")).distinct().join(sketched.select("no", "text_id"), "no")
    texts = docs.join(needed, "text_id").groupBy("no").agg(F.first("text").alias("text"))
    texts = common.written(texts, "near-duplicates")
    first, second = texts.select(F.col("no").alias("a"), F.col("text").alias("x")), texts.select(F.col("no").alias("b"), F.col("text").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(verified, "a long, b long")


def parts_of(docs: DataFrame, sketched: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``no, part``: the connected part of alike texts that each text belongs to, named by its smallest ``no``."""
    members = bucket_members(sketched)
    near = connected_components(links(docs, sketched, centre_pairs(members, sketched), threshold).toDF("src", "dst"))
    parts = common.written(sketched.select("no", "bytes").join(near, F.col("no") == F.col("vertex"), "left").select(
        "no", F.coalesce("component", "no").alias("part"), "bytes"), "near-duplicates")
    bridges = remaining_links(members, sketched, docs, parts, threshold)
    return parts.join(connected_components(bridges), F.col("part") == F.col("vertex"), "left").select(
        "no", F.coalesce("component", "part").alias("part"))


def text_id(text: str) -> F.Column:
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Near-duplicate classes of texts: ``text_id, class_id, class_size, keep_text``.

    One row for each different text (``text_id`` is its MD5). ``class_id`` is the
    smallest ``key`` in the class, null only if all are; ``class_size`` counts rows.
    ``keep_text`` is true for the text of that row. Equal texts are always in one class; null equals
    empty text, and texts without words are near to no other text.
    """
    named = docs.select(F.col(key).alias("key"), text_id(text).alias("text_id"), F.col(text).alias("text"))
    sketched = sketches(named).groupBy("text_id").agg(
        F.first("buckets").alias("buckets"), F.first("registers").alias("registers"), F.first("bytes").alias("bytes"))
    sketched = common.with_row_id(sketched, "no", "near-duplicates")
    parts = parts_of(named.select("text_id", "text"), sketched, threshold)
    rows = named.groupBy("text_id").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    placed = rows.join(sketched.select("text_id", "no"), "text_id").join(parts, "no").select("text_id", "first", "n", F.col("part").alias("component"))
    best = placed.groupBy("component").agg(F.min(F.struct(F.col("first").isNull(), "first", "text_id")).alias("best"), F.sum("n").alias("class_size"))
    return placed.join(best, "component").select(
        "text_id", F.col("best.first").alias("class_id"), "class_size", (F.col("text_id") == F.col("best.text_id")).alias("keep_text"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that of the smallest ``key``; columns stay as they are.

    Rows that repeat both key and text are one document and stay together.
    """
    found = classes(docs, key, text).filter("class_size > 1").alias("c")
    stays = F.col("c.keep_text") & F.col(f"d.{key}").eqNullSafe(F.col("c.class_id"))
    return docs.alias("d").join(found, (text_id(f"d.{text}") == F.col("c.text_id")) & ~stays, "left_anti")
