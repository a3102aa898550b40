"""Checks and deduplication on a customer export read as a stream.

The export arrives as Parquet files in a folder; ``last_modified`` is the
event time and some rows arrive late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cleanlens.functions import rules
from cleanlens.functions.exprs import col, missing, present, round_half_up
from cleanlens.operators.clean import drop_duplicates
from cleanlens.sources.tables import read_if_present, stream_table

DAILY_SCHEMA = "day date, rows bigint, missing_cells bigint, completeness double, invalid_emails bigint, invalid_phones bigint"


def dedup_stream(spark: SparkSession, folder: str, table: str, out_dir: str, checkpoint_dir: str,
                 order_col: str = "row_id"):
    """Drop repeated rows (equal in every column but ``order_col``; nulls and
    NaN equal) however far apart and in whatever order they arrive.

    Each micro-batch appends, in its own folder, the lowest row of every group
    unless an earlier batch wrote a lower one (null-safe anti-join on the sink,
    which is the dedup state; the first batch has none to read); ``read_dedup`` then takes the lowest of each
    group. A replayed batch overwrites its folder, so a restart neither repeats
    nor loses a row. ``order_col`` has no value twice.
    """
    stream = stream_table(spark, folder, table)
    names = [c for c in stream.columns if c != order_col]
    sink_schema = StructType([*stream.schema.fields, StructField("batch_id", LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = drop_duplicates(batch, order_col)
        if batch_id:
            fresh = unseen(fresh.alias("new"), batch_id)
        fresh.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    def unseen(best: DataFrame, batch_id: int) -> DataFrame:
        seen = read_if_present(spark, out_dir, sink_schema).filter(F.col("batch_id") < batch_id).alias("old")
        same = [F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")) for c in names]
        return best.join(seen, [*same, F.col(f"old.`{order_col}`") <= F.col(f"new.`{order_col}`")], "left_anti")

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_dedup(spark: SparkSession, out_dir: str, order_col: str = "row_id") -> DataFrame:
    return drop_duplicates(spark.read.parquet(out_dir).drop("batch_id"), order_col)


def daily_quality_stream(spark: SparkSession, folder: str, table: str, out_dir: str, checkpoint_dir: str,
                         time_col: str = "last_modified", order_col: str = "row_id"):
    """Per calendar day of ``time_col``: rows, missing data cells and invalid
    e-mail and phone values (nulls invalid).  No watermark, so a late row
    counts in its own day however late it is; the running aggregates live in
    the checkpoint's state store, and each batch rewrites the (small) daily
    table in complete mode, so a restart neither loses nor double counts."""
    stream = stream_table(spark, folder, table)
    fields = [f for f in stream.schema.fields if f.name != order_col]
    miss = sum((F.when(missing(col(f.name), f.dataType), 1).otherwise(0) for f in fields), F.lit(0))
    email = [f for f in fields if rules.is_email_column(f.name)]
    phone = [f for f in fields if rules.is_phone_column(f.name)]
    bad_email = sum((F.when(rules.email_invalid(present(col(f.name), f.dataType)), 1).otherwise(0) for f in email), F.lit(0))
    bad_phone = sum((F.when(rules.phone_invalid(present(col(f.name), f.dataType)), 1).otherwise(0) for f in phone), F.lit(0))
    agg = stream.select(F.to_date(col(time_col)).alias("day"), miss.alias("_m"), bad_email.alias("_e"),
                        bad_phone.alias("_p")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_m").alias("missing_cells"), F.sum("_e").alias("invalid_emails"),
        F.sum("_p").alias("invalid_phones"))
    k = len(fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("day", F.col("rows").cast("bigint"), F.col("missing_cells").cast("bigint"),
                           round_half_up(F.lit(100.0) - F.col("missing_cells") / (F.col("rows") * F.lit(k)) * 100.0)
                           .alias("completeness"),
                           F.col("invalid_emails").cast("bigint"), F.col("invalid_phones").cast("bigint"))
        out.write.mode("overwrite").parquet(out_dir)

    return (agg.writeStream.outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
