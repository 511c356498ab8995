"""Resolving repeated deliveries to one current row per key.

Both resolutions rank the rows of a key and keep the first. Written as
``row_number() == 1`` over a window, Spark plans a partial group limit before
the shuffle (each task keeps one row per key), so repeated copies of a row,
however many, collapse inside each task before anything moves; the final
limit after the shuffle picks the winner. Rows tied on every ranking column
are identical, so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_KEY = ("fox_id", "balance_date")


def first_per_key(rows: DataFrame, key: tuple[str, ...], ranking: list[Column]) -> DataFrame:
    """The first row of each ``key`` under ``ranking``, all columns kept."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*ranking))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def latest_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """One current row per (fox_id, balance_date).

    Rows with a NULL key part are dropped. The winner has the greatest
    ``loaded_at``; ties go to the greatest balance, then last-transaction time,
    then ``days_inactive``, NULL ranking lowest in each.
    """
    ranking = [
        F.col("loaded_at").desc_nulls_last(),
        F.col("balance").desc_nulls_last(),
        F.col("max_transaction_created_at").desc_nulls_last(),
        F.col("days_inactive").desc_nulls_last(),
    ]
    keyed = snapshot.where(F.col("fox_id").isNotNull() & F.col("balance_date").isNotNull())
    return first_per_key(keyed, SNAPSHOT_KEY, ranking)


def ledger_version_rank() -> list[Column]:
    """What ranks the versions of a transaction; the greatest is final."""
    return [F.col("ingested_at"), F.col("status") != F.lit("pending"), F.col("status")]


def final_ledger_versions(ledger: DataFrame) -> DataFrame:
    """One final version per ``transaction_id``, every column copied from it.

    The final version arrived last (greatest ``ingested_at``); among rows that
    arrived at the same time a settled status beats ``pending``, then the
    alphabetically greatest status wins. Exact replays collapse to one row.
    """
    ranking = [column.desc_nulls_last() for column in ledger_version_rank()]
    return first_per_key(ledger, ("transaction_id",), ranking)
