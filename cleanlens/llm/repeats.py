"""Remove passages that occur more than once in a corpus, found with suffix automata.

A passage is repeated if a window of ``WINDOW`` words also starts anywhere else.
The reference is the corpus itself, so it is cut into shards by content: of the
word groups in a window, the one with the smallest hash is its anchor, and equal
windows have equal anchors. Neighbouring windows with one anchor form a piece.
Pieces whose anchor is unique can't repeat; pieces that are equal as a whole are
counted by hash. What remains, pieces that share an anchor and differ, goes to
the anchor's shard, where an automaton of the shard's pieces tells for every
window that is streamed through it how often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanlens.llm import common, words

WINDOW = 35
ANCHOR = 10
#: Pieces of anchors with more different ones than this are cut again by longer anchors, and what is
#: still shared then is counted by the hashes of its windows.
MOST_PIECES = 200
LONG_ANCHOR = 24
U = words.U


def pieces(hashes: np.ndarray, rows: np.ndarray, size: int = ANCHOR) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: ``row, first, windows`` (first word and number of windows), ``anchor, content``.

    An anchor has ``size`` words.
    """
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("row", "first", "windows", "anchor", "content")}
    grams = np.zeros(len(hashes) - size + 1, U)
    for k in range(size):
        grams = grams * U(words.BASE) + hashes[k:k + len(grams)]
    grams = words.mix(grams)
    low = U((1 << 24) - 1)
    ordered = (grams & ~low) | (np.arange(len(grams), dtype=U) & low)
    span = 1
    least = ordered
    while 2 * span <= WINDOW - size + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = WINDOW - size + 1 - span
    least = np.minimum(least[:n], least[rest:rest + n])
    whole = rows[:n] == rows[WINDOW - 1:]
    new = np.r_[True, (least[1:] != least[:-1]) | ~whole[:-1]] & whole
    first = np.flatnonzero(new)
    run = np.cumsum(new)[whole] - 1
    windows = np.bincount(run, minlength=len(first))
    at = first - first % (1 << 24) + (least[first] & low).astype(np.int64)
    at += (at < first) * (1 << 24)
    power, inverse = words.powers(words.BASE, len(hashes) + 1), words.powers(words.INVERSE, len(hashes) + 1)
    total = np.r_[U(0), np.cumsum(hashes * power[:-1], dtype=U)]
    content = words.mix((total[first + windows + WINDOW - 1] - total[first]) * inverse[first] + windows.astype(U))
    start = np.searchsorted(rows, rows[first])
    return {"row": rows[first], "first": first - start, "windows": windows, "anchor": grams[at].view(np.int64), "content": content.view(np.int64)}


def piece_table(docs: DataFrame) -> DataFrame:
    """Pieces of every row of ``text_id, text``; texts of fewer than ``WINDOW`` words have none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = words.text_bytes(batch[1])
            for i, j in words.chunks(at):
                found = pieces(*words.word_hashes(data, at[i:j + 1], ~words.SPACES)[:2])
                yield pa.RecordBatch.from_arrays([
                    batch[0].take(pa.array(found["row"] + i)), pa.array(found["first"].astype(np.int32)), pa.array(found["windows"].astype(np.int32)),
                    pa.array(found["anchor"]), pa.array(found["content"])], ["text_id", "first", "windows", "anchor", "content"])

    return docs.select("text_id", "text").mapInArrow(cut, "text_id binary, first int, windows int, anchor long, content long")


class SuffixAutomaton:
    """All parts of the added sequences, and how often each occurs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.next) - 1

    def _target(self, p: int, symbol: int) -> int:
        """The state of p's sequence with ``symbol`` added, split off if it also stands for longer ones."""
        q = self.next[p][symbol]
        if self.length[q] == self.length[p] + 1:
            return q
        twin = self._state(self.length[p] + 1, self.link[q], self.next[q].copy())
        self.link[q] = twin
        while p != -1 and self.next[p].get(symbol) == q:
            self.next[p][symbol] = twin
            p = self.link[p]
        return twin

    def add(self, sequence: list[int], times: int) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._target(last, symbol)
            else:
                new, p = self._state(self.length[last] + 1, 0, {}), last
                while p != -1 and symbol not in self.next[p]:
                    self.next[p][symbol] = new
                    p = self.link[p]
                if p != -1:
                    self.link[new] = self._target(p, symbol)
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Let every sequence count where it is the end of a longer one."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, sequence: list[int], window: int) -> list[int]:
        """Starts of windows of ``sequence`` that occur at least twice, from the longest match that ends at each word."""
        state, matched, out = 0, 0, []
        for i, symbol in enumerate(sequence):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if matched >= window and self.count[state] > 1:
                out.append(i - window + 1)
        return out


def judged_by_automata(contested: DataFrame) -> DataFrame:
    """Repeated windows among pieces that share an anchor: ``text_id, first, windows``.

    ``contested`` holds each different piece once: ``anchor, text_id, first, n,
    words`` (64-bit words), with ``n`` its number of occurrences. Each task streams its
    anchors in order and holds one anchor's automaton at a time.
    """
    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judge(group: pd.DataFrame) -> list[tuple[bytes, int, int]]:
            automaton, sequences = SuffixAutomaton(), [np.frombuffer(w, np.int64).tolist() for w in group["words"]]
            for sequence, n in zip(sequences, group["n"]):
                automaton.add(sequence, n)
            automaton.finish()
            return [(t, first + s, 1) for t, first, n, sequence in zip(group["text_id"], group["first"], group["n"], sequences)
                    if n == 1 for s in automaton.repeated(sequence, WINDOW)]

        held = None
        for batch in batches:
            rows = batch.to_pandas() if held is None else pd.concat([held, batch.to_pandas()])
            full, held = rows[rows["anchor"] != rows["anchor"].iloc[-1]], rows[rows["anchor"] == rows["anchor"].iloc[-1]]
            yield table([x for _, g in full.groupby("anchor", sort=False) for x in judge(g)])
        if held is not None:
            yield table(judge(held))

    def table(found: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                                          ["text_id", "first", "windows"])

    ordered = contested.select("anchor", "text_id", "first", "n", "words").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(shard, "text_id binary, first int, windows int")


def recut(crowded: DataFrame) -> DataFrame:
    """Pieces cut by anchors of ``LONG_ANCHOR`` words; those whose new anchor is unique are left out."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.frombuffer(raw, U) for raw in batch["words"].to_pylist()]
            flat, rows = np.concatenate([*hashes, np.zeros(0, U)]), np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            found = pieces(flat, rows, LONG_ANCHOR)
            owner = pa.array(found["row"])
            parts = [hashes[r][f:f + n + WINDOW - 1].tobytes() for r, f, n in zip(found["row"], found["first"], found["windows"])]
            first = batch["first"].take(owner).to_numpy() + found["first"]
            yield pa.RecordBatch.from_arrays([
                pa.array(found["anchor"]), batch["text_id"].take(owner), pa.array(first.astype(np.int32)), batch["n"].take(owner), pa.array(parts, pa.binary())],
                ["anchor", "text_id", "first", "n", "words"])

    parts = crowded.select("text_id", "first", "n", "words").mapInArrow(cut, "anchor long, text_id binary, first int, n long, words binary")
    parts = common.written(parts, "repeated-passages")
    shared = common.written(parts.groupBy("anchor").agg(F.sum("n").alias("total")).filter("total > 1").select("anchor"), "repeated-passages")
    return parts.join(shared, "anchor")


def judged_by_hash(contested: DataFrame) -> DataFrame:
    """The same for pieces of which an anchor may have any number: single windows are counted by anchor and hash."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, place, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for k, raw in enumerate(batch["words"].to_pylist()):
                hashes = np.frombuffer(raw, U)
                grams, at = words.gram_hashes(hashes, np.zeros(len(hashes), int), WINDOW)
                owner.append(np.full(len(at), k))
                place.append(at.astype(np.int32))
                found.append(grams.view(np.int64))
            take = pa.array(np.concatenate(owner))
            first = batch["first"].take(take).to_numpy() + np.concatenate(place)
            yield pa.RecordBatch.from_arrays([batch["anchor"].take(take), pa.array(np.concatenate(found)), batch["text_id"].take(take),
                                              pa.array(first.astype(np.int32)), batch["n"].take(take)], ["anchor", "window", "text_id", "first", "n"])

    single = contested.select("anchor", "text_id", "first", "n", "words").mapInArrow(
        split, "anchor long, window long, text_id binary, first int, n long")
    single = common.written(single, "repeated-passages")
    often = single.groupBy("anchor", "window").agg(F.sum("n").alias("total")).filter("total > 1")
    return single.filter("n = 1").join(often, ["anchor", "window"]).select("text_id", "first", F.lit(1).alias("windows"))


def with_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` pieces (``text_id, first, windows`` and others) with the hashes of their words, read from one copy of each text."""
    others = [c for c in wanted.columns if c not in ("text_id",)]
    lists = wanted.groupBy("text_id").agg(F.collect_list(F.struct(*others)).alias("wanted"))
    texts = docs.join(lists.select("text_id"), "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text")).join(lists, "text_id")
    fields = ", ".join(f"{c} {wanted.schema[c].dataType.simpleString()}" for c in others)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = words.text_bytes(batch["text"])
            for i in range(len(at) - 1):
                hashes = words.word_hashes(data, at[i:i + 2], ~words.SPACES)[0]
                rows = batch["wanted"].slice(i, 1).flatten()
                parts = [hashes[f:f + n + WINDOW - 1].tobytes() for f, n in zip(rows.field("first").to_pylist(), rows.field("windows").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch["text_id"].take(pa.array([i] * len(rows))), *[rows.field(c) for c in others], pa.array(parts, pa.binary())],
                                                 ["text_id", *others, "words"])

    return texts.select("text_id", "text", "wanted").mapInArrow(read, f"text_id binary, {fields}, words binary")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``text_id, first, windows``: runs of repeated windows in rows of ``text_id, text``; a run may be given more than once."""
    found = piece_table(docs)
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("alike")).filter("n > 1")
    anchors = common.written(anchors.select("anchor", "alike"), "repeated-passages")
    shared = common.written(found.join(anchors, "anchor"), "repeated-passages")
    differ = shared.filter("not alike")
    contents = differ.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_id", "first", "windows")).alias("at"))
    contents = common.written(contents.select("anchor", "content", "n", "at.*"), "repeated-passages")
    crowded = common.written(contents.groupBy("anchor").agg((F.count(F.lit(1)) > MOST_PIECES).alias("crowded")), "repeated-passages")
    judged = common.written(with_words(docs, contents.drop("content").join(crowded, "anchor")), "repeated-passages")
    often = contents.filter("n > 1").select("anchor", "content")
    place = ["text_id", "first", "windows"]
    return shared.filter("alike").select(place).unionByName(differ.join(often, ["anchor", "content"]).select(place)).unionByName(
        judged_by_automata(judged.filter("not crowded"))).unionByName(judged_by_hash(recut(judged.filter("crowded"))))


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``kept``: ``text`` without repeated passages, ``n_words`` and ``n_removed``.

    Every word in a window of ``WINDOW`` words that also starts elsewhere, in
    the same text or another, is removed; the words that stay are joined by single spaces.
    Windows are judged on the texts as they come. Null counts as empty.
    Underscores are put before ``kept`` if ``docs`` has such a column.
    """
    body, name, mark = F.coalesce(F.col(text), F.lit("")), common.fresh_name(docs, "kept"), common.fresh_name(docs, "text_key")
    text_id = F.unhex(F.md5(body.cast("binary")))
    spans = repeated_windows(docs.select(text_id.alias("text_id"), body.alias("text")))
    spans = spans.groupBy("text_id").agg(F.collect_set(F.struct("first", "windows")).alias("spans"))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def keep(texts: pa.Array, runs: pa.Array) -> pa.Array:
        (data, at), out, n_words, n_removed = words.text_bytes(texts), [], [], []
        for i in range(len(texts)):
            found = data[at[i]:at[i + 1]].tobytes().split()
            edges, rows = np.zeros(len(found) + 1, np.int64), runs.slice(i, 1).flatten()
            np.add.at(edges, rows.field("first").to_numpy(), 1)
            np.add.at(edges, rows.field("first").to_numpy() + rows.field("windows").to_numpy() + WINDOW - 1, -1)
            stays = np.cumsum(edges[:-1]) == 0
            out.append(b" ".join([found[k] for k in np.flatnonzero(stays)]) if len(rows) else b" ".join(found))
            n_words.append(len(found))
            n_removed.append(len(found) - int(stays.sum()))
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                          ["text", "n_words", "n_removed"])

    joined = docs.withColumn(mark, text_id).alias("d").join(spans.alias("s"), F.col(f"d.{mark}") == F.col("s.text_id"), "left")
    return joined.select(*[F.col(f"d.{c}") for c in docs.columns], keep(F.col(f"d.{text}"), F.col("s.spans")).alias(name))
