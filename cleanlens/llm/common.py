"""Working tables, row identity, bounded samples and ranks shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.session import written

#: ASCII white space separates words; everything else belongs to one.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_id(df: DataFrame, name: str, job: str) -> DataFrame:
    """``df`` written with a unique row number, so that rows with null or repeated ids stay apart."""
    return written(df.withColumn(name, F.monotonically_increasing_id()), job)


def hash_below(key: Column, share: float) -> Column:
    """True for about ``share`` of the keys, the same ones in every run."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them if there are no more."""
    total = df.count()
    return (df if total <= rows else df.filter(hash_below(F.col(key), 0.97 * rows / total))).limit(rows)


def even_sample(df: DataFrame, key: str, text: str, group: str, rows: int, least: int) -> DataFrame:
    """About ``rows`` rows of ``df``, shared out evenly among the values of ``group``; all of them if there are no more.

    Where that leaves a value fewer than ``least`` rows, it still gets as many,
    so that every value occurs however rare it is. Rows are chosen by a hash of
    ``key`` and ``text``; repeated rows count once.
    """
    place, upto, top = fresh_name(df, "place"), fresh_name(df, "upto"), 1 << 62
    placed = df.withColumn(place, F.pmod(F.xxhash64(key, text), F.lit(top)))
    sizes = placed.groupBy(group).agg(F.count(F.lit(1)), F.min(place)).collect()
    left, share = rows, least
    for i, size in enumerate(sorted(r[1] for r in sizes)):
        share = max(least, left // (len(sizes) - i))
        if size > share:
            break
        left -= size
    limits = [(r[0], top if r[1] <= share else max(r[2], top * share // r[1])) for r in sizes]
    limits = df.sparkSession.createDataFrame(limits, f"`{group}` {df.schema[group].dataType.simpleString()}, `{upto}` long")
    chosen = placed.join(F.broadcast(limits), group).filter(F.col(place) <= F.col(upto))
    return chosen.dropDuplicates([place]).select(df.columns)


def ranked(df: DataFrame, keys: list[str], order: list[str], name: str, job: str) -> DataFrame:
    """``df`` with ``name``: the row's 0-based place within ``keys`` by ``order``.

    Rows are dealt out by ranges of keys and order together, and each range
    counts from the sum of the ranges before it, so that a key with most of
    the rows is still numbered by many tasks. Give only narrow columns: they
    are written before the ranges are drawn, which reads them twice.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = fresh_name(df, "range_no")
    dealt = written(written(df, job).repartitionByRange(n, *keys, *order).withColumn(part, F.spark_partition_id()), job)
    before = fresh_name(dealt, "rows_before")
    sizes = dealt.groupBy(*keys, part).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    here = Window.partitionBy(*keys, part).orderBy(*order)
    numbered = dealt.withColumn(name, F.row_number().over(here) - 1).alias("a")
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*keys, part)]
    return numbered.join(sizes.alias("b"), on).select(
        *[F.col(f"a.{c}") for c in df.columns], (F.col(f"a.{name}") + F.col(f"b.{before}")).alias(name))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def with_labels(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` with a known ``label`` (0 or 1) as ``key, text, y``; the highest counts if a key has several."""
    marks = labels.filter(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("y"))
    return docs.select(key, text).join(marks, key)


def labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return with_labels(documents(spark, folder), spark.read.parquet(os.path.join(folder, "labels.parquet")), label)


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key's text, modulo ``divisor``: the fold a row belongs to (null keys: fold of empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor
