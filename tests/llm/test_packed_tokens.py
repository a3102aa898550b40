"""Packed sequences hold their tokens."""

from collections import Counter

import corpus_pipeline
from cleanlens.llm import packing


def test_packed_pieces_keep_their_tokens(spark, monkeypatch):
    keys = [None, None, 7, 7, 8]
    rows = [(k, 0, i % 3 + 1, bytes([i, 0, 0, 0]) * (i % 3 + 1), i % 3 + 1) for i, k in enumerate(keys)]
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long, ids binary, doc_tokens long")
    monkeypatch.setenv("TOKENIZER_DIR", "unused")
    monkeypatch.setattr(packing, "token_pieces", lambda docs, tokenizer, bits: pieces)
    got = corpus_pipeline.pack(spark, pieces, "unused").collect()
    assert Counter((r.doc_id, r.length, bytes(r.ids)) for r in got) == Counter((r[0], r[2], r[3]) for r in rows)
    assert sorted(r.offset for r in got)[0] == 0 and all(len(r.ids) == 4 * r.length for r in got)
