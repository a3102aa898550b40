"""Exact deduplication with state that outlives a run.

A stream of text digests feeds keyed state in RocksDB on the executors' disks,
saved in the stream's checkpoint and never expired. For each digest it keeps the
number of rows, and the row that stays: the one with the largest id, with the
place where its text lies. Digests only nominate: rows that share one are
grouped by their full text before any is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm import common
from cleanlens.session import run_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Many small stores: each would set aside several MB of disk before it holds anything.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def stream_digests(rows: DataFrame, state: str) -> DataFrame:
    """Feed what is new in a stream of ``digest, id, locator`` to the state kept in folder ``state``.

    Returns the groups known so far as ``digest, n, last`` with ``last`` the
    row of the largest id (then locator). Call it again with the same folder
    after more rows have arrived, or after a stop: each row counts once.
    """
    spark = rows.sparkSession
    groups = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "locator")).alias("last"))
    found = os.path.join(state, "groups")

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(found, f"batch={number}"))

    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        query = groups.writeStream.outputMode("update").option("checkpointLocation", os.path.join(state, "checkpoint")).foreachBatch(save).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    updates = spark.read.schema(groups.schema).parquet(found)
    latest = updates.groupBy("digest").agg(F.max(F.struct("n", "last")).alias("g"))
    return common.written(latest.select("digest", "g.n", "g.last"), "exact-duplicates")


def grouped(docs: DataFrame, row: str, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``docs`` as written with a unique row number ``row``, and each row's group of texts equal byte for byte.

    The groups have narrow rows: ``row, key, digest, size, keep_id, kept``.
    ``digest`` is the text's SHA-256, ``size`` the number of rows, ``keep_id``
    the largest ``key`` (null if all are null), and ``kept`` is true for exactly
    one row of a group: of that key, the last one written. Null text equals empty text.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-duplicates")
    body, mark = F.coalesce(F.col(text), F.lit("")), common.fresh_name(docs, "text_digest")
    docs.withColumn(row, F.monotonically_increasing_id()).withColumn(
        mark, F.struct(digest(F.col(text)).alias("digest"), F.xxhash64(body).alias("check"))).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    narrow = lambda df: df.select(f"{mark}.*", F.col(key).alias("id"), F.col(row).alias("row"))
    arriving = narrow(spark.readStream.schema(rows.schema).parquet(f"{folder}/rows"))
    hits = stream_digests(arriving.select("digest", "id", F.col("row").alias("locator")), f"{folder}/state").filter("n > 1")
    suspects = rows.select(F.col(f"{mark}.digest").alias("digest"), body.alias("body"), F.struct(
        F.col(key).alias("id"), F.col(row).alias("row")).alias("last")).join(hits.select("digest"), "digest", "left_semi")
    equal = common.written(suspects, "exact-duplicates").groupBy("digest", "body").agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last"))
    equal = equal.select("digest", F.xxhash64("body").alias("check"), "n", "last")
    alone = F.col("n").isNull()
    groups = narrow(rows).join(equal, ["digest", "check"], "left").select(
        F.col("row").alias(row), F.col("id").alias(key), "digest", F.coalesce("n", F.lit(1)).alias("size"),
        F.when(alone, F.col("id")).otherwise(F.col("last.id")).alias("keep_id"), (alone | (F.col("last.row") == F.col("row"))).alias("kept"))
    return rows.drop(mark), groups


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each text, that of the largest ``key``; columns stay as they are."""
    row = common.fresh_name(docs, "row_no")
    rows, groups = grouped(docs, row, key, text)
    return rows.join(groups.filter("not kept").select(row), row, "left_anti").drop(row)
