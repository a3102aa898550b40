"""Jobs over a folder of tables: each reads whole tables, applies one operator and returns its full result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm import common, exactdup, language, licenses, mixing, neardup, packing, pieces, quality, repeats, toxicity, vector_codes, vectors


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from training."""
    held = common.remainder("doc_id", 3) == 1
    model = quality.fit(common.labelled(spark, folder, "quality").filter(~held))
    scored = common.documents(spark, folder).select("doc_id", held.alias("held_out"), quality.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents, without the fifth of the ids that is held out."""
    return toxicity.fit(common.labelled(spark, folder, "toxic").filter(common.remainder("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    score = toxicity.score(toxicity_model(spark, folder), F.col("text"))
    scored = common.documents(spark, folder).select("doc_id", (common.remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from training."""
    docs, held = common.documents(spark, folder), common.remainder("doc_id", 4) == 2
    model = language.fit(docs.filter(~held))
    found = docs.select("doc_id", held.alias("held_out"), language.predict(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    docs = common.documents(spark, folder).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return mixing.copies(docs).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one that stays."""
    _, groups = exactdup.grouped(common.documents(spark, folder).select("doc_id", "text"), "row_no")
    return groups.select("doc_id", "keep_id", F.col("size").alias("group_size"), "kept", F.col("digest").alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id."""
    docs = common.documents(spark, folder).select("doc_id", "text")
    found = neardup.classes(docs)
    return docs.select("doc_id", neardup.text_id("text").alias("text_id")).join(found, "text_id").select(
        "doc_id", "class_id", "class_size", (F.col("keep_text") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 2048; ``tokenizer`` defaults to a file in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(common.documents(spark, folder), tokenizer)
    spans = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.packed(spans)


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that whole documents or single lines of them consist of."""
    return licenses.find_licenses(common.documents(spark, folder), licenses.known_digests(spark))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what stays."""
    docs = repeats.without_repeats(common.documents(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", "kept.n_words", "kept.n_removed", exactdup.digest(F.col("kept.text")).alias("kept_sha256"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings that are alike within their label."""
    return vectors.linked_vectors(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))


def piece_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text that they decode to; ``model`` defaults to a file in TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = common.documents(spark, folder).select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return ids.withColumn("decoded", pieces.decode(F.col("ids"), model)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        exactdup.digest(F.col("decoded")).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and the digest of the codebooks."""
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    found, codebooks = vector_codes.compress(table, keep=("label",))
    coded = common.written(found, "vector-codes")
    by_label = common.written(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.alias("v").join(by_label.alias("l"), F.col("v.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
