"""Loading named tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; filters and column pruning
    reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same table as a stream of its files, whether it is one file or a folder of them.

    A micro-batch takes all files that wait, since each one has its own cost, whatever it reads.
    """
    # In braces the path is a pattern, which unlike a plain path may also name a single file.
    pattern = os.path.join(folder, f"{{{name}.parquet}}")
    return spark.readStream.schema(read_table(spark, folder, name).schema).parquet(pattern)


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was ever written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
