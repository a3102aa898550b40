"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a table, which is
written as Parquet and read again as the next stage's ``docs``; all but the last
keep the columns of documents. ``folder`` holds the label table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm import common, exactdup, mixing, neardup, packing, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the label table does not find toxic."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return toxicity.without_toxic(docs, toxicity.fit(common.with_labels(docs, labels, "toxic")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exactdup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each class of near-duplicates."""
    return neardup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's tokens, 16 bits each, and where they go: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset, sequence_tokens``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_tokens(packing.token_pieces(docs, tokenizer, bits=16))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = common.documents(spark, folder)
    for name, stage in STAGES:
        docs = common.written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
