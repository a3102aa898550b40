"""Blocked fuzzy matching equals a brute-force comparison of every pair."""

from __future__ import annotations

import os
import random
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import functions as F
from cleanlens.operators import duplicates
from cleanlens.plans import customer


def brute_force(rows, threshold=0.85):
    out = {}
    for i, (ra, sa) in enumerate(rows):
        for rb, sb in rows[i + 1:]:
            if not sa or not sb or sa[:6] != sb[:6]:
                continue
            a, b = (sa, sb) if ra < rb else (sb, sa)
            r = 1.0 if a == b else SequenceMatcher(None, a, b).ratio()
            if r >= threshold:
                out[(min(ra, rb), max(ra, rb))] = round(r + 1e-12, 3)
    return out


def test_part_pairs_equal_brute_force(spark, sf001):
    part = spark.read.parquet(os.path.join(sf001, "part.parquet")).filter(F.col("p_partkey") < 600)
    sigs = duplicates.row_signature(part, "p_partkey", None)
    got = {(r["left_row_id"], r["right_row_id"]): r["similarity"] for r in duplicates.fuzzy_pairs(sigs).collect()}
    rows = sorted((r["row_id"], r["signature"]) for r in sigs.collect())
    want = brute_force(rows)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_clusters_are_connected_components(spark):
    pairs = spark.createDataFrame([(1, 2, 0.9), (2, 3, 0.9), (7, 9, 1.0), (10, 11, 0.88)],
                                  "left_row_id bigint, right_row_id bigint, similarity double")
    got = {r["row_id"]: (r["cluster_id"], r["cluster_size"]) for r in duplicates.fuzzy_clusters(pairs).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 2), 9: (7, 2), 10: (10, 2), 11: (10, 2)}


def test_separator_only_signature_is_empty(spark):
    df = spark.createDataFrame([(1, None, "日本", None)], "row_id bigint, name string, email string, phone string")
    r = duplicates.row_signature(df).collect()[0]
    assert r["signature"] == "" and r["block"] is None


def made_up_signatures(count):
    """Random texts around a few stems, short and long, in one block and a small one; made up for the test."""
    rng = random.Random(7)
    stems = ["anndorle" + "".join(rng.choices("abcdefgh0123_", k=k)) for k in (12, 45, 90, 230)]
    out = []
    for i in range(count):
        text = list(rng.choice(stems))
        for _ in range(rng.randrange(1, len(text) // 6)):
            text[rng.randrange(8, len(text))] = rng.choice("abcdefgh0123_")
        text = "".join(text) if i % 9 else "berta_" + "".join(rng.choices("xy", k=8))
        out.append((i, text, text[:6]))
    return out


def test_large_blocks_are_compared_in_parts_without_losing_a_pair(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "PART_SIGNATURES", 60)
    rows = made_up_signatures(400)
    sigs = spark.createDataFrame(rows, "row_id bigint, signature string, block string")
    got = {(r["left_row_id"], r["right_row_id"]): r["similarity"] for r in duplicates.fuzzy_pairs(sigs).collect()}
    want = brute_force([r[:2] for r in rows])
    assert len(want) > 500 and set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_pairs_of_many_copies_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "LIST_ROWS", 20, raising=False)
    # Made-up signatures; near copies lie between the copies, and the first two texts are similar in one order only.
    texts = ["annabe_yzzxyxzxyxxxxyyzxzyzxy", "annabe_yzzxyxzzxxyyxxxyxzyzxy", "annabe_yzzxyxzxyxxxxyyzxzyzx"]
    rows = [(i, texts[0] if i % 5 else texts[1 + i % 2], "annabe") for i in range(400)]
    pairs = duplicates.fuzzy_pairs(spark.createDataFrame(rows, "row_id bigint, signature string, block string"))
    found = pairs.withColumn("task", F.spark_partition_id()).collect()
    want = brute_force([r[:2] for r in rows])
    assert len(found) == len(want) and {(r["left_row_id"], r["right_row_id"]): r["similarity"] for r in found} == want
    assert len({r["task"] for r in found}) > 16


def test_links_of_copies_grow_with_their_number(spark):
    rows = [(i, "annaberg_1", "annabe") for i in range(500)] + [(500, "annaberg_2", "annabe"), (501, "annabe_zzzzzzzz", "annabe")]
    sigs = spark.createDataFrame(rows, "row_id bigint, signature string, block string")
    links = duplicates.fuzzy_links(sigs)
    assert links.count() == 500
    got = {(r["row_id"], r["cluster_id"], r["cluster_size"]) for r in duplicates.fuzzy_clusters(links).collect()}
    assert got == {(i, 0, 501) for i in range(501)}


def test_clusters_are_cleaned_without_pairing_all_copies(spark, tmp_path, monkeypatch):
    # Made-up people: forty equal records, a near copy of them and a stranger.
    people = [(i, "Anna Berg", "anna@example.com", "5550100001") for i in range(40)]
    people += [(40, "Anna Bergh", "anna@example.com", "5550100001"), (41, "Omar Ali", "omar@example.com", None)]
    spark.createDataFrame(people, "row_id bigint, name string, email string, phone string").write.parquet(
        str(tmp_path / "customer_records.parquet"))
    clusters, links = duplicates.fuzzy_clusters, []
    monkeypatch.setattr(duplicates, "fuzzy_clusters", lambda pairs: links.append(pairs.count()) or clusters(pairs))
    kept = customer.dedupe_by_fuzzy_clusters(spark, str(tmp_path)).collect()
    assert sorted(r["row_id"] for r in kept) == [0, 41]
    assert links == [40]
