"""Tables published in slices that switch to a new version all at once.

A run writes its rows to a folder of its own and then one small file: the list
of all slices and the folder that holds each. Readers follow the newest list.
Until it is written they see the old slices, afterwards the new ones, never a
part of either. A run that stops before leaves the table as it was, and a slice
that a run found empty leaves the table.

Lists and folders of earlier runs stay, for readers that still use them. One
job at a time may publish to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.plans.tables_out import read_if_exists, write_table

LIST = "slice string, folder string, run string"
NULL_SLICE = "__HIVE_DEFAULT_PARTITION__"


def current_slices(spark: SparkSession, target: str) -> tuple[int, dict[str, str]]:
    """Number of the newest list (0: none yet) and the folder of each slice."""
    lists = read_if_exists(spark, f"{target}/versions")
    newest = lists and lists.agg(F.max(F.struct("version", "run")).alias("v")).first()["v"]
    if not newest:
        return 0, {}
    # One row per slice of the table: a date, a month or a bucket.
    rows = lists.where((F.col("version") == newest["version"]) & (F.col("run") == newest["run"])).where("slice is not null").collect()
    return newest["version"], {r["slice"]: r["folder"] for r in rows}


def publish_slices(rows: DataFrame, target: str, by: str, replace: Iterable | None = None, everything: bool = False) -> None:
    """Make ``rows`` the new content of their slices, the values of ``by`` (dates or whole numbers).

    Slices named in ``replace`` without any rows go; with ``everything``, so do all others.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    write_table(rows, f"{target}/runs/run={run}", partition_by=by)
    written = read_if_exists(spark, f"{target}/runs/run={run}")
    found = [r[0] for r in written.select(by).distinct().collect()] if written is not None else []
    version, slices = current_slices(spark, target)
    gone = {_name(value) for value in replace or ()}
    slices = {} if everything else {name: folder for name, folder in slices.items() if name not in gone}
    slices.update((_name(value), f"run={run}/{by}={_name(value)}") for value in found)
    listed = [(None, None, run), *((name, folder, run) for name, folder in slices.items())]
    # A single file, which appears whole when Spark commits it.
    spark.createDataFrame(listed, LIST).coalesce(1).write.mode("append").parquet(f"{target}/versions/version={version + 1}")


def read_slices(spark: SparkSession, target: str, schema: T.StructType | str) -> DataFrame:
    """The table as last published, no rows if nothing has been."""
    empty = spark.createDataFrame([], schema)
    _, slices = current_slices(spark, target)
    if not slices:
        return empty
    paths = [f"{target}/runs/{folder}" for folder in slices.values()]
    return spark.read.schema(empty.schema).option("basePath", f"{target}/runs").parquet(*paths).select(*empty.columns)


def _name(value: object) -> str:
    return NULL_SLICE if value is None else str(value)
