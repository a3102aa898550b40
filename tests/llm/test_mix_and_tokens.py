"""Mixes come near their targets, and packed tokens are those of whole texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from cleanlens.llm import mixing, packing

DRAW = random.Random(4)


def plain_targets(sizes: dict) -> dict:
    """Targets by filling up one source after the other."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in targets]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = [s for s in free if share[s] > 3 * sizes[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = 3 * sizes[s]
            left -= targets[s]


def test_every_source_comes_near_its_target(spark):
    # One source has a document longer than all its others together, one has three documents, one has no words.
    sizes = {"a": [DRAW.randint(0, 300) for _ in range(400)], "b": [5000] + [DRAW.randint(1, 20) for _ in range(80)],
             "c": [700, 500, 30], None: [DRAW.randint(1, 90) for _ in range(300)], "d": [0, 0], "e": [9] * 500}
    rows = [(i, s, n) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    table = spark.createDataFrame(rows + [rows[0]], "doc_id long, source string, size long")
    sizes["a"].append(rows[0][2])
    got = mixing.copies(table).collect()
    targets, taken = plain_targets({s: sum(ns) for s, ns in sizes.items()}), defaultdict(int)
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r[0], r[2]) for r in rows + [rows[0]])
    for r in got:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3 and r.source_size == sum(sizes[r.source]) and abs(r.target - targets[r.source]) < 1e-6
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (30 if source == "c" else 0.03 * target)
    assert sorted(map(tuple, mixing.copies(table.repartition(5)).collect()), key=str) == sorted(map(tuple, got), key=str)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def made_up_texts():
    parts = [*"abzAZ'',.()09 \n\t", "'s", "'re", "É", "é", " ", "\x1c", "İ", "Σ", "中", "the", "½", "'S", "<|endoftext|>", " word"]
    return ["".join(DRAW.choices(parts, k=DRAW.randint(0, 15))) for _ in range(3000)] + [None, "", " ", "Long text, " * 3000]


@pytest.mark.parametrize("file, bits", [("word_bpe_49k.json", 32), ("word_bpe_49k.json", 16), ("byte_bpe_50k.json", 32)])
def test_pieces_hold_the_ids_of_whole_texts(spark, tokenizers, file, bits):
    from tokenizers import Tokenizer

    path, texts = os.path.join(tokenizers, file), made_up_texts()
    plain, found = Tokenizer.from_file(path), defaultdict(dict)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.token_pieces(table, path, capacity=100, bits=bits).collect():
        ids = np.frombuffer(r.ids, f"<u{bits // 8}").tolist()
        assert len(ids) == r.length <= 100
        found[r.doc_id][r.start] = (ids, r.doc_tokens)
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [t for _, (ids, _) in sorted(found[i].items()) for t in ids] == want
        assert {n for _, n in found[i].values()} == {len(want)}


def test_sequences_have_no_gaps_and_hold_every_piece(spark):
    rows = [(i % 90, DRAW.choice([1, 2, 3, 9, 32, DRAW.randint(1, 32)])) for i in range(900)]
    got = packing.packed(spark.createDataFrame(rows, "doc_id long, length long"), capacity=32).collect()
    assert sorted((r.doc_id, r.length) for r in got) == sorted(rows)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length, r.sequence_tokens))
    for places in sequences.values():
        ends = np.cumsum([n for _, n, _ in sorted(places)])
        assert [o for o, _, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] == places[0][2] <= 32
    assert len(sequences) <= 1.05 * sum(n for _, n in rows) / 32 + 1
