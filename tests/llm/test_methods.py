"""The arithmetic inside the corpus operators, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from cleanlens.llm import neardup, packing, repeats, toxicity, vectors, words


def test_plan_places_every_piece_once_without_gaps():
    draw = random.Random(1)
    for _ in range(200):
        capacity = draw.randint(1, 40)
        counts = {draw.randint(1, capacity): draw.randint(1, 60) for _ in range(8)}
        ranks, sequences = {k: [] for k in counts}, {}
        for length, first, after, sequence, offset, used in packing.plan(counts, capacity):
            ranks[length] += range(first, after)
            for k in range(after - first):
                sequences.setdefault(sequence + k, []).append((offset, length, used))
        assert all(sorted(ranks[k]) == list(range(n)) for k, n in counts.items())
        for places in sequences.values():
            end = 0
            for offset, length, _ in sorted(places):
                assert offset == end
                end += length
            assert end == places[0][2] <= capacity


def test_automaton_counts_windows_like_a_dictionary():
    draw = random.Random(2)
    for _ in range(50):
        parts = [[draw.randint(0, 2) for _ in range(draw.randint(0, 30))] for _ in range(4)]
        seen = Counter(tuple(p[i:i + 5]) for p in parts for i in range(len(p) - 4))
        automaton = repeats.SuffixAutomaton()
        for p in parts:
            automaton.add(p, 1)
        automaton.finish()
        for p in parts:
            assert automaton.repeated(p, 5) == [i for i in range(len(p) - 4) if seen[tuple(p[i:i + 5])] > 1]


def test_word_hashes_follow_words_only():
    data, at = words.text_bytes(pa.array(["ab cd ab", None, "", "cd\tx  y", "é"]))
    hashes, rows, spans = words.word_hashes(data, at, ~words.SPACES)
    assert rows.tolist() == [0, 0, 0, 3, 3, 3, 4]
    assert [bytes(data[a:b]).decode() for a, b in spans] == ["ab", "cd", "ab", "cd", "x", "y", "é"]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 5


def test_registers_agree_as_often_as_texts_are_alike():
    base = [f"w{i}" for i in range(400)]
    other = base[:330] + [f"v{i}" for i in range(70)]
    texts = pa.array([" ".join(base), " ".join(other), None, "one"])
    exact = neardup.similarity(texts.slice(0, 1), texts.slice(1, 1))[0]
    assert abs(exact - 326 / 466) < 1e-9
    data, at = words.text_bytes(texts)
    found = neardup.signatures(*neardup.shingles(data, at), 4)
    assert abs((found[0] == found[1]).mean() - exact) < 0.17 and not found[2].any() and len(set(found[3].tolist())) == 1


def test_rotation_keeps_length_and_near_vectors_share_a_bucket():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(300, 48))
    assert np.allclose(np.linalg.norm(vectors.hadamard(np.pad(x, ((0, 0), (0, 16)))), axis=1), np.linalg.norm(x, axis=1))
    a, b = vectors.bucket_keys(x), vectors.bucket_keys(x + 0.05 * draw.normal(size=x.shape))
    assert all(set(i) & set(j) for i, j in zip(a.tolist(), b.tolist()))


def test_ftrl_finds_the_words_that_matter():
    # Made-up texts: only "vile" marks the toxic ones.
    draw = random.Random(3)
    texts = [" ".join(draw.choice("abcdefgh") for _ in range(20)) + (" Vile!" if i % 4 == 0 else "") for i in range(600)]
    rows, labels = list(toxicity.text_features(pa.array(texts))), np.array([i % 4 == 0 for i in range(600)], float)
    model = toxicity.train_ftrl(rows[:400], labels[:400])
    assert ((toxicity.logits(model.dense(), model.bias, pa.array(texts[400:])) > 0) == labels[400:]).all()
    assert len(model.features) < 400
