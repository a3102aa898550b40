"""Session settings and the shared working folder.

Jobs that write tables (cleaned copies, quarantines, history, report
bundles, stream state) put them below the cluster's shared checkpoint folder,
named by ``spark.checkpoint.dir``, so that any executor can read them after a
restart.  Each run takes a fresh subfolder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "cleanlens", job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared working folder, read again: work behind it is never repeated.

    Sums by a key are written before they are joined back to rows of that key:
    Spark can then split the rows of a hot key over many tasks.
    """
    path = os.path.join(run_dir(df.sparkSession, job), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
