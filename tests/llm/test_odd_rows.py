"""Corpus operators on small tables with nulls, empty texts, repeated rows and columns named like their results."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cleanlens.llm import exactdup, licenses, mixing, neardup, repeats

LONG = " ".join(f"w{i}" for i in range(60))
ROWS = [(1, LONG, "a", 0), (2, LONG, None, 0), (2, LONG, None, 0), (3, LONG + " end", "a", 1), (4, None, "b", 1), (5, "", "b", 1),
        (None, "Released under the MIT Licence!", "b", 1), (7, "short text", "c", 2)]
SCHEMA = "doc_id long, text string, source string, kept int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_one_row_of_each_text_stays(docs, nothing):
    got = exactdup.distinct_texts(docs)
    assert got.columns == docs.columns
    assert sorted(str(r[0]) for r in got.collect()) == ["2", "3", "5", "7", "None"]
    assert exactdup.distinct_texts(nothing).count() == 0


def test_near_copies_leave_the_smallest_id(docs, nothing):
    assert sorted(str(r[0]) for r in neardup.without_near_duplicates(docs).collect()) == ["1", "4", "7", "None"]
    assert neardup.without_near_duplicates(nothing).count() == 0


def test_repeated_passages_go(docs, nothing):
    got = {str(r[0]): r["_kept"] for r in repeats.without_repeats(docs).collect()}
    assert got["3"]["text"] == "end" and got["1"]["n_removed"] == 60 and got["7"]["text"] == "short text"
    assert (got["4"]["text"], got["4"]["n_words"]) == ("", 0)
    assert repeats.without_repeats(nothing).count() == 0


def test_mix_keeps_columns_and_limits_copies(docs, nothing):
    got = mixing.mixed(docs)
    assert got.columns == docs.columns and got.count() <= 3 * len(ROWS)
    assert mixing.mixed(nothing).count() == 0


def test_license_notice_in_another_spelling(spark, docs):
    got = licenses.find_licenses(docs, licenses.known_digests(spark)).collect()
    assert [tuple(r) for r in got] == [(None, "MIT", 1)]


@pytest.mark.parametrize("block", [1000, 20])
def test_family_of_edits_falls_into_the_classes_of_all_its_links(spark, monkeypatch, block):
    # Made-up texts: edits of one original, many of them about as far apart as the threshold allows.
    monkeypatch.setattr(neardup, "BLOCK", block)
    draw = random.Random(5)
    texts = []
    for _ in range(120):
        edited = [f"w{i}" for i in range(200)]
        for at in draw.sample(range(200), draw.randint(1, 9)):
            edited[at] = f"x{draw.randint(0, 10 ** 9)}"
        texts.append(" ".join(edited))
    lowest = list(range(len(texts)))
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)]
    alike = neardup.similarity(pa.array([texts[i] for i, _ in pairs]), pa.array([texts[j] for _, j in pairs])) >= 0.8
    for (i, j), linked in zip(pairs, alike):
        if linked:
            old, new = max(lowest[i], lowest[j]), min(lowest[i], lowest[j])
            lowest = [new if x == old else x for x in lowest]
    assert 1 < len(set(lowest)) < len(texts)
    found = neardup.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    ids = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", neardup.text_id("text").alias("text_id"))
    assert {r[0]: r[1] for r in ids.join(found, "text_id").select("doc_id", "class_id").collect()} == dict(enumerate(lowest))
