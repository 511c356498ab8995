"""Attaching account-register attributes to snapshot or ledger rows.

The register has one row per account. Rows without an account id skip the
join entirely (they would all hash to one shuffle partition and could hold a
large share of the data); they get NULL attributes and are kept. The join
itself is a plain equi-join on ``fox_id``: Spark broadcasts the register
projection only when its measured size is under the broadcast threshold and
otherwise shuffles both sides, and adaptive execution re-plans at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_status(status: Column | str = "account_status") -> Column:
    """Status trimmed of surrounding white space and lower-cased; NULL stays NULL."""
    status = F.col(status) if isinstance(status, str) else status
    return F.lower(F.btrim(status, F.lit(" \t\n\x0b\f\r")))


def with_account_attributes(rows: DataFrame, accounts: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """``rows`` plus one column per entry of ``attributes`` (computed on the register).

    Every input row is returned exactly once; attributes are NULL when the
    account id is NULL or absent from the register.
    """
    register = accounts.where(F.col("fox_id").isNotNull()).select(
        "fox_id", *[expr.alias(name) for name, expr in attributes.items()]
    )
    keyed = rows.where(F.col("fox_id").isNotNull()).join(register, "fox_id", "left")
    unkeyed = rows.where(F.col("fox_id").isNull()).select(
        *rows.columns,
        *[F.lit(None).cast(register.schema[name].dataType).alias(name) for name in attributes],
    )
    return keyed.select(*rows.columns, *attributes).unionByName(unkeyed)
