"""Scores of every table of a database, whatever its columns and types."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.operators import score
from cleanlens.session import run_dir, written
from cleanlens.sources import sinks
from cleanlens.sources.tables import read_table

log = logging.getLogger(__name__)

TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
          "documents", "labels", "embeddings", "pages", "conversations", "benchmark")


def scan_tables(spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], out_dir: str, history_path: str | None = None) -> DataFrame:
    """One row of scores for each table, given by name as a function that opens it.

    A table that can't be opened or scored is listed with its error in table ``errors`` below ``out_dir``, and the
    others continue. One scan-history row is appended for each scored table.
    """
    scored, errors = [], []
    for name, opened in tables.items():
        try:
            scored.append(written(score.quality_summary({name: opened()}, exclude=()), "scan-tables"))
        except Exception as exc:  # one failing table must not stop the others
            log.warning("scan of table %s failed: %s", name, exc)
            errors.append((name, str(exc)))
    sinks.write_parquet(spark.createDataFrame(errors, "version string, error string"), out_dir, "errors")
    nothing = spark.createDataFrame([], "version string, total_rows bigint, total_columns int, " + ", ".join(f"{c} double" for c in score.SUMMARY_COLUMNS[3:]))
    found = functools.reduce(DataFrame.unionByName, scored, nothing)
    history = found.select("version", F.col("version").alias("file_source"), F.col("total_rows").alias("rows"), F.col("total_columns").alias("cols"),
                           F.col("overall_missing_score").alias("missing_score"), F.col("duplicate_rows_percent").alias("duplicate_percent"),
                           F.col("data_health_score").alias("health_score"))
    sinks.append_history(spark, history, history_path or f"{out_dir}/scan_history")
    return found


def scan_database(spark, tables_dir, names: Sequence[str] = TABLES, out_dir: str | None = None) -> DataFrame:
    """Scores of the named tables; every column counts as data, keys included."""
    opened = {name: functools.partial(read_table, spark, tables_dir, name) for name in names}
    return scan_tables(spark, opened, out_dir or run_dir(spark, "scan_database"))
