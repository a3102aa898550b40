"""Sinks: cleaned tables, quarantines, headed CSV, scan history and audit log.

Row counts of written tables come from ``DataFrame.observe`` during the
write itself, so reporting them costs no extra pass over the data.  History
and audit tables are append-only Parquet: a new run adds rows under a new
``run_id`` and never rewrites earlier ones.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

HISTORY_SCHEMA = ("run_id string, version string, file_source string, rows bigint, cols int, missing_score double, "
                  "duplicate_percent double, health_score double, created_at timestamp")
AUDIT_SCHEMA = ("step_no int, action string, column string, rows_before bigint, rows_after bigint, dropped bigint, "
                "filled bigint, details string, logged_at timestamp")


def write_parquet(df: DataFrame, base: str, name: str, mode: str = "overwrite") -> str:
    path = os.path.join(base, name)
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, base: str, name: str, partition_by: str | None = None) -> tuple[str, int]:
    """Write a headed CSV (quoted where needed, doubled inner quotes, no
    whitespace trimming) and return its path and data row count."""
    path = os.path.join(base, name)
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    w = (observed.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", False)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("nullValue", "").option("emptyValue", '""').option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)
    return path, int(obs.get["rows"])


#: Records in one part of a file written by ``write_csv_files``.
PART_RECORDS = 1_000_000
#: Parts of files that one task of ``write_csv_files`` should write.
TASK_PARTS = 100


def csv_line(fields: Column) -> Column:
    """An array of texts as one CSV record: null as nothing, other fields quoted where a reader needs it."""
    quoted = lambda x: F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    field = lambda x: F.when(x.isNull(), "").when((x == "") | x.rlike('[",\r\n]'), quoted(x)).otherwise(x)
    line = F.array_join(F.transform(fields, field), ",")
    return F.when(line == "", F.lit('""')).otherwise(line)


def write_csv_files(headers: DataFrame, records: DataFrame, base: str) -> None:
    """Write many CSV files with headers of their own in one job.

    ``headers`` has ``artifact`` (the file's name), ``fields`` and ``records``, their number; ``records`` has
    ``artifact, part, place, fields``. A file is a folder ``artifact=<name>`` below ``base``, with its records in
    order of ``place``. ``part`` is 0, or ``place`` over ``PART_RECORDS`` for files of any size; each part has the header.
    A file takes its time however short it is, so the number of tasks follows that of the files and their records.
    """
    last = F.greatest(F.lit(0), F.ceil(F.col("records") / PART_RECORDS) - 1)
    parts, total = headers.agg(F.sum(last + 1), F.sum("records")).first()
    tasks = 1 + (parts or 0) // TASK_PARTS + (total or 0) // PART_RECORDS
    heads = headers.select("artifact", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part"), F.lit(-1).cast("long").alias("place"), "fields")
    lines = heads.unionByName(records.select("artifact", F.col("part").cast("long"), F.col("place").cast("long"), "fields"))
    placed = lines.select("artifact", "part", "place", csv_line(F.col("fields")).alias("line")).repartition(tasks, "artifact", "part")
    # Tasks put their files in place themselves; otherwise the driver would move all of them, one by one, at the end.
    out = placed.sortWithinPartitions("artifact", "part", "place").drop("place").write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    out.partitionBy("artifact", "part").mode("append").text(base)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    # A null value that no file holds: only a field without quotes is then null, and "" is an empty text.
    r = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("nullValue", "\u0000")
    r = r.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema:
        r = r.schema(schema)
    return r.csv(path)


def write_json_lines(df: DataFrame, base: str, name: str) -> str:
    path = os.path.join(base, name)
    df.write.mode("overwrite").json(path)
    return path


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_history(spark: SparkSession, rows: DataFrame, path: str, run_id: str | None = None) -> str:
    """Append scan-history rows ``(version, file_source, rows, cols,
    missing_score, duplicate_percent, health_score)`` under one ``run_id``."""
    rid = run_id or new_run_id()
    out = rows.select(
        F.lit(rid).alias("run_id"), F.col("version").cast("string"), F.col("file_source").cast("string"),
        F.col("rows").cast("bigint"), F.col("cols").cast("int"), F.col("missing_score").cast("double"),
        F.col("duplicate_percent").cast("double"), F.col("health_score").cast("double"),
        F.current_timestamp().alias("created_at"))
    out.write.mode("append").parquet(path)
    return rid


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


class AuditLog:
    """Append-only log of cleaning steps with their row and cell counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.step = 0

    def record_step(self, action: str, column: str | None, before: DataFrame, after: DataFrame,
                    filled: int | None, details: dict) -> None:
        self.step += 1
        rb = before.count()
        ra = after.count()
        row = [(self.step, action, column, rb, ra, rb - ra, filled, json.dumps(details, default=str),
                _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
        df = self.spark.createDataFrame(
            row, "step_no int, action string, column string, rows_before bigint, rows_after bigint, dropped bigint, "
                 "filled bigint, details string, logged_at timestamp_ntz")
        df.withColumn("logged_at", F.col("logged_at").cast("timestamp")).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)

    def note(self, action: str) -> None:
        """Log an analysis step that changes no rows."""
        self.step += 1
        row = [(self.step, action, None, None, None, None, None, json.dumps({"action": action}),
                _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
        df = self.spark.createDataFrame(
            row, "step_no int, action string, column string, rows_before bigint, rows_after bigint, dropped bigint, "
                 "filled bigint, details string, logged_at timestamp_ntz")
        df.withColumn("logged_at", F.col("logged_at").cast("timestamp")).write.mode("append").parquet(self.path)


def write_then_read(df: DataFrame, base: str, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and read it back,
    cutting its lineage so a lost executor recomputes nothing upstream."""
    return df.sparkSession.read.parquet(write_parquet(df, base, name))
