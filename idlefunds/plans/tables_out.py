"""Writing job results as Parquet tables.

Tables partitioned by a date are written with dynamic partition overwrite:
a rerun replaces exactly the partitions it produces and leaves the others,
so reruns and restarts never duplicate rows. Files are staged by Spark's
commit protocol and moved into place when the job commits.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from idlefunds.session import work_folder


def write_table(df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True) -> None:
    """Overwrite ``path`` (only the produced partitions when ``partition_by`` is given).

    Rows are rebalanced on the partition column first: adaptive execution
    then packs small partitions into few files and splits large ones across
    tasks, instead of every task writing a file into every partition. A
    write known to produce one partition value skips this (``rebalance=False``).
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing has been written there yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A new folder under the shared checkpoint root for one run of ``job`` over all of ``source``.

    Each run's table holds what the source holds now, without dates that have
    since gone from it, and earlier runs' tables stay as they are for their readers.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return work_folder(spark, f"{job}/{tag}/run", fresh=True)
