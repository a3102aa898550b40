"""Stream and incremental jobs over the customer export and upload notices.

Each job runs its stream to the end of the available input
(``availableNow``) with state and output below the shared checkpoint folder,
then returns the sink's content.
"""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cleanlens.functions.exprs import round_half_up
from cleanlens.session import run_dir, written
from cleanlens.sources.csv_lines import dataset_name
from cleanlens.sources.tables import read_table
from cleanlens.streaming import records as R
from cleanlens.streaming import uploads as U


def streaming_record_dedup(spark, tables_dir, base: str | None = None):
    base = base or run_dir(spark, "streaming_record_dedup")
    q = R.dedup_stream(spark, tables_dir, "customer_records", os.path.join(base, "out"),
                       os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return R.read_dedup(spark, os.path.join(base, "out"))


def streaming_quality_windows(spark, tables_dir, base: str | None = None):
    base = base or run_dir(spark, "streaming_quality_windows")
    q = R.daily_quality_stream(spark, tables_dir, "customer_records", os.path.join(base, "out"),
                               os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return spark.read.schema(R.DAILY_SCHEMA).parquet(os.path.join(base, "out"))


def streaming_upload_scan(spark, tables_dir, base: str | None = None):
    base = base or run_dir(spark, "streaming_upload_scan")
    lines = read_table(spark, tables_dir, "csv_lines")
    q = U.stream_upload_scan(spark, tables_dir, "uploads", lines, os.path.join(base, "out"),
                             os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return U.read_results(spark, os.path.join(base, "out"))


def incremental_upload_scan(spark, tables_dir, state_dir: str | None = None, max_notices: int | None = 200):
    state = state_dir or run_dir(spark, "incremental_upload_scan")
    uploads = read_table(spark, tables_dir, "uploads")
    lines = read_table(spark, tables_dir, "csv_lines")
    return U.incremental_scan(spark, uploads, lines, state, max_notices=max_notices).select(
        "upload_id", "archive", "path", "uploaded_at", "status", "total_rows", F.col("total_columns").cast("int"),
        "overall_missing_score", "duplicate_rows_percent", "data_health_score")


def dataset_health_trend(spark, tables_dir):
    """Health score of each scanned upload beside that of the upload before it in the same dataset.

    A dataset is named by its files: up to the first ``_``, or else without the
    extension. Uploads follow each other by the time they landed, not by their notices.
    """
    scans = written(incremental_upload_scan(spark, tables_dir).filter("status = 'scanned'"), "dataset-health-trend")
    before = Window.partitionBy("dataset").orderBy("uploaded_at", "upload_id")
    scored = scans.select("upload_id", dataset_name(F.col("path")).alias("dataset"), "uploaded_at", F.col("data_health_score").alias("health_score"))
    scored = scored.withColumn("previous_health_score", F.lag("health_score").over(before))
    return scored.withColumn("health_change", round_half_up(F.col("health_score") - F.col("previous_health_score")))
