"""Scanning uploaded files as their notices arrive.

A notice names a file ``(archive, path)``.  Repeated notices (same
``upload_id``) are dropped whenever they arrive.  For each new notice only
the lines of the files it names are read (a semi-join on the file), those
files are parsed and scored, and one row per ``upload_id`` is written:

* status ``missing`` when no line of the file exists,
* ``skipped`` for a non-CSV file, ``unreadable`` for a CSV file without a
  header or with a record wider than its header,
* ``scanned`` with the file's scores otherwise.

``stream_upload_scan`` does this with Structured Streaming (deduplication
state in the checkpoint, an idempotent per-batch sink); ``incremental_scan``
does it as restartable batch runs that remember the last committed notice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.operators import cells as C
from cleanlens.operators.running import running_columns
from cleanlens.session import written
from cleanlens.sources import csv_lines as L
from cleanlens.sources.tables import read_if_present, stream_table

RESULT_SCHEMA = ("upload_id bigint, archive string, path string, uploaded_at timestamp_ntz, status string, "
                 "total_rows bigint, total_columns int, overall_missing_score double, duplicate_rows_percent double, "
                 "data_health_score double")
NOTICE_COLUMNS = ("upload_id", "archive", "path", "uploaded_at", "notified_at")


def scan_notices(notices: DataFrame, lines: DataFrame) -> DataFrame:
    """Status and scores of the files named by ``notices`` (one row per upload_id)."""
    n = notices.select(*NOTICE_COLUMNS).dropDuplicates(["upload_id"]).withColumn(
        "fk", L.file_key(F.col("archive"), F.col("path")))
    files = n.select("fk").distinct()
    sub = lines.withColumn("fk", L.file_key(F.col("archive"), F.col("path"))).join(files, "fk", "left_semi").drop("fk")
    present = sub.select(L.file_key(F.col("archive"), F.col("path")).alias("fk")).distinct().withColumn(
        "_present", F.lit(True))
    rec = written(L.records(sub), "upload-scan")
    bad = L.unreadable_csv_files(sub, rec).select(L.file_key(F.col("archive"), F.col("path")).alias("fk"), "reason")
    versions = written(L.manifest(sub, "all", rec), "upload-scan")
    cols = L.version_columns(versions)
    raw = written(L.cells(sub, versions, rec), "upload-scan")
    tc = written(C.typed_cells(raw, C.infer_types(raw)), "upload-scan")
    scores = C.version_scores(tc, cols, versions.select("version", "rows", "cols")).join(
        versions.select("version", "fk"), "version")
    j = n.join(present, "fk", "left").join(bad, "fk", "left").join(scores, "fk", "left")
    status = (F.when(F.col("_present").isNull(), F.lit("missing"))
              .when(F.col("reason") == "not_csv", F.lit("skipped"))
              .when(F.col("reason").isNotNull(), F.lit("unreadable"))
              .otherwise(F.lit("scanned")))
    scanned = status == "scanned"
    return j.select("upload_id", "archive", "path", "uploaded_at", status.alias("status"),
                    *[F.when(scanned, F.col(c)).alias(c) for c in (
                        "total_rows", "total_columns", "overall_missing_score", "duplicate_rows_percent",
                        "data_health_score")])


COMMIT_SCHEMA = "run int, notified_at timestamp_ntz, upload_id bigint"


def _write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    # Overwriting the batch's own folder makes a replayed batch idempotent.
    df.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scan table: one row per upload_id (the earliest batch wins)."""
    df = read_if_present(spark, out_dir, f"{RESULT_SCHEMA}, batch_id int")

    w = Window.partitionBy("upload_id").orderBy("batch_id")
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        *[c.split(" ")[0] for c in RESULT_SCHEMA.split(", ")])


def stream_upload_scan(spark: SparkSession, tables_dir: str, table: str, lines: DataFrame, out_dir: str,
                       checkpoint_dir: str, available_now: bool = True):
    """Read notices as a stream, drop repeated upload_ids (state kept in the
    checkpoint, no watermark so late notices always count) and upsert each
    batch's scan results keyed by upload_id.  A batch takes every notice that
    waits, since each one reads the lines anew.  Returns the started query."""
    fresh = stream_table(spark, tables_dir, table).dropDuplicates(["upload_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        _write_batch(scan_notices(batch, lines), out_dir, batch_id)

    w = fresh.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def incremental_scan(spark: SparkSession, uploads: DataFrame, lines: DataFrame, state_dir: str,
                     max_notices: int | None = None, max_runs: int | None = None) -> DataFrame:
    """Process notices after the last committed point, in ``notified_at``
    order, ``max_notices`` per run and at most ``max_runs`` runs.

    The files of all these runs are scanned together, their results are written
    in the batch of the first run, and then all runs are committed at once: the
    number of runs costs nothing. A stop can happen anywhere; runs whose commit
    is missing are redone and overwrite that batch.  Returns the scan table."""
    results = os.path.join(state_dir, "results")
    commits = os.path.join(state_dir, "commits")
    last = read_if_present(spark, commits, COMMIT_SCHEMA).orderBy(F.col("run").desc()).limit(1).collect()
    first, pending = 0, uploads.select(*NOTICE_COLUMNS)
    if last:
        first, at, upload = last[0]["run"] + 1, F.lit(last[0]["notified_at"]), F.lit(last[0]["upload_id"])
        pending = pending.filter((F.col("notified_at") > at) | ((F.col("notified_at") == at) & (F.col("upload_id") > upload)))
    run = F.lit(first)
    if max_notices is not None:
        pending = running_columns(pending, ("notified_at", "upload_id"), {"place": F.lit(1)})
        run += F.floor((F.col("place") - 1) / max_notices)
    pending = pending.withColumn("run", run.cast("int"))
    if max_runs is not None:
        pending = pending.filter(F.col("run") < first + max_runs)
    pending = written(pending, "upload-scan")
    if not pending.isEmpty():
        # Runs that stopped before their commit have left results; they write all of them again.
        done = read_if_present(spark, results, f"{RESULT_SCHEMA}, batch_id int").filter(F.col("batch_id") < first).select("upload_id")
        new = written(pending.join(done, "upload_id", "left_anti"), "upload-scan")
        _write_batch(scan_notices(new, lines), results, first)
        ends = pending.groupBy("run").agg(F.max(F.struct("notified_at", "upload_id")).alias("end"))
        ends.select("run", "end.notified_at", "end.upload_id").write.mode("append").parquet(commits)
    return read_results(spark, results)
