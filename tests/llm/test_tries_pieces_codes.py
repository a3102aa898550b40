"""Conversation tries, SentencePiece ids and vector codes equal plain computations on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cleanlens.llm import pieces, trie, vector_codes

# Made-up turns: few different ones, so that conversations share openings; null turns, roles and texts, and repeated rows.
DRAW = random.Random(3)
TURNS = [(c, None if DRAW.random() < 0.02 else t, DRAW.choice(["user", "user", None]), DRAW.choice(["a", "bé", "", None]))
         for c in range(60) for t in range(DRAW.choice([1, 2, 3, 9]))]
TURNS += TURNS[:5] + [(100, t, "user", "a") for t in range(70)] + [(101, t, "user", "a") for t in range(75)]


def plain_trie(rows, others=()):
    turns, members = defaultdict(list), defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()} | {c: [] for c in others}
    for conv in sorted(paths):
        for d in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:d])].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(m[:-1] == n and m for m in members) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("band, group", [(32, 1024), (3, 4)])
def test_trie_of_openings(spark, monkeypatch, band, group):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "GROUP", group)
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    others = spark.createDataFrame([(-5,), (7,), (300,)], "conv_id long")
    got = trie.nodes(trie.numbered_turns(rows), others)
    assert sorted(tuple(r) for r in got.collect()) == plain_trie(TURNS, {-5, 300})


def test_trie_of_nothing(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.nodes(trie.numbered_turns(rows)).count() == 0


@pytest.fixture(scope="module")
def piece_model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_equal_those_of_whole_texts(spark, piece_model):
    from sentencepiece import SentencePieceProcessor

    model, parts = SentencePieceProcessor(model_file=piece_model), ["a", "é", " ", "  ", "▁", "\n", "\x00", "𝄞", "the", "ﬁ", "<s>", "中", " "]
    texts = ["".join(DRAW.choices(parts, k=DRAW.randint(0, 12))) for _ in range(3000)] + [None, "", " ", "▁", "x" * 100_000, " " * 3000, "word " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "ids long, text string")
    coded = rows.select("ids", pieces.encode(rows["text"], piece_model).alias("found"))
    got = {r[0]: (r[1], r[2]) for r in coded.select("ids", "found", pieces.decode(coded["found"], piece_model)).collect()}
    for i, text in enumerate(texts):
        want = model.encode(text or "")
        assert got[i] == (want, model.decode(want))
    assert rows.filter("ids < 0").select(pieces.encode(rows["text"], piece_model)).count() == 0


def test_small_tables_of_words_give_the_same_pieces(monkeypatch, piece_model):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 10)
    encoder = pieces.PieceEncoder(piece_model)
    texts = pa.array(["", "a b  c", None, "one very long text of many words", " b", ""])
    assert encoder.by_word and encoder.encode(texts).to_pylist() == encoder.model.encode([t or "" for t in texts.to_pylist()])


def plain_codes(rows, parts, entries, rounds):
    ids = sorted(rows)
    x = np.floor(np.array([rows[i] for i in ids]) * 4096).astype(np.int64).reshape(len(ids), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    away = lambda p: ((x[:, p, None] - books[p]) ** 2).sum(-1)
    for _ in range(rounds):
        near = [away(p).argmin(1) for p in range(parts)]
        for p in range(parts):
            for e in set(near[p].tolist()):
                books[p, e] = [int(v) // int((near[p] == e).sum()) for v in x[near[p] == e, p].sum(0)]
    last = [away(p) for p in range(parts)]
    return {i: (bytes(int(a[k].argmin()) for a in last), int(sum(a[k].min() for a in last))) for k, i in enumerate(ids)}, books


@pytest.mark.parametrize("number, width", [(700, 2), (5, 2), (300, 5)])
def test_codes_equal_plain_rounds(spark, number, width):
    draw = np.random.default_rng(number)
    centres = draw.normal(size=(9, 8 * width))
    good = {i: (centres[i % 9] + draw.normal(size=8 * width) * 0.05 * (i % 3)).tolist() for i in range(number)}
    bad = [None, [], [float("nan")] * 8 * width, [None] * 8 * width, [float("inf")] + [0.0] * (8 * width - 1)]
    rows = [(i, v, "x") for i, v in good.items()] + [(-1 - i, v, None) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(3)
    found, books = vector_codes.compress(table)
    want, want_books = plain_codes(good, 8, 16, 6)
    assert {r[0]: (bytes(r[1]), r[2]) for r in found.collect()} == want
    assert (books == want_books).all()


def test_codes_of_nothing(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found, books = vector_codes.compress(table)
    assert found.count() == 0 and books.size == 0


def test_boxes_keep_every_entry_that_can_be_nearest():
    draw = np.random.default_rng(1)
    points, entries = draw.integers(-9, 9, (500, 3)), draw.integers(-9, 9, (12, 3))
    blocks = vector_codes.in_blocks(points)
    entry, away = vector_codes.nearest(blocks, entries)
    plain = ((points[:, None] - entries) ** 2).sum(-1)
    assert (entry == plain.argmin(1)).all() and (away == plain.min(1)).all()
    assert vector_codes.shortlists(blocks.low, blocks.high, entries).mean() < 0.7
