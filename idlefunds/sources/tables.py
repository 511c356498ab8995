"""Readers for the wallet tables.

Every reader applies a declared schema: the file's own schema is checked
against it first (all declared columns present, each readable without loss),
then columns are selected and cast to the declared types. A missing or
incompatible column therefore fails at read time, on the driver, before any
job runs or anything is written. Selecting only the declared columns keeps
Parquet column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.sources import schemas

SNAPSHOT_TABLE = "active_inactive_accounts_balance"
LEDGER_TABLE = "wallet_transactions"
ACCOUNTS_TABLE = "wallet_accounts"
BAND_SETS_TABLE = "inactivity_bands"


class SchemaMismatchError(ValueError):
    """A source lacks a declared column or holds one that cannot be read losslessly."""


_INTEGRAL_WIDTH = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _integral_digits(dt: T.DataType) -> int | None:
    for cls, digits in _INTEGRAL_WIDTH.items():
        if isinstance(dt, cls):
            return digits
    return None


def is_lossless(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` is representable exactly in ``target``."""
    if source == target:
        return True
    src_digits = _integral_digits(source)
    tgt_digits = _integral_digits(target)
    if src_digits is not None and tgt_digits is not None:
        return src_digits <= tgt_digits
    if isinstance(target, T.DecimalType):
        if isinstance(source, T.DecimalType):
            return source.scale <= target.scale and (
                source.precision - source.scale <= target.precision - target.scale
            )
        if src_digits is not None:
            return src_digits <= target.precision - target.scale
    if isinstance(source, T.NullType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly the declared columns, typed."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif not is_lossless(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"cannot be read as {field.dataType.simpleString()} without loss"
            )
    if problems:
        raise SchemaMismatchError(f"{source}: " + "; ".join(problems))
    return df.select(
        [
            (F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` under a declared schema (see :func:`conform`)."""
    return conform(spark.read.parquet(path), schema, source=path)


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` in a folder holding one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, SNAPSHOT_TABLE), schemas.SNAPSHOT)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, LEDGER_TABLE), schemas.LEDGER)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, ACCOUNTS_TABLE), schemas.ACCOUNTS)


def read_band_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, BAND_SETS_TABLE), schemas.BAND_SETS)
