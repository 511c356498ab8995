"""The ledger: posted transactions and balance snapshots derived from them.

The raw feed repeats transactions (pending first, then final; exact replays);
:func:`idlefunds.operators.dedup.final_ledger_versions` reduces it to one
final version per transaction. The posted ledger is those final versions with
status ``posted`` and both an account and an amount.

Deriving snapshots. A snapshot for date D holds, per register account opened
by the end of D, the exact sum of its posted amounts created by the end of D
and its latest such transaction. Activity is aggregated per (account, day)
first, which collapses hot accounts (one settlement account may carry a large
share of all rows) inside each task before anything is shuffled. A
running sum per account over these days and the snapshot dates gives every
date's state. Per-account window
partitions hold at most one row per active day and one per snapshot date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.functions import measures as M
from idlefunds.functions.dates import as_date, date_literal, days_since, end_of_day
from idlefunds.sources.schemas import DERIVED_SNAPSHOT

POSTED = "posted"

# Columns the balance and activity jobs use; projecting them before version
# resolution keeps free text (descriptions) out of the scan and the shuffle.
BALANCE_COLUMNS = ("transaction_id", "fox_id", "created_at", "amount", "transaction_type", "status", "ingested_at")


def balance_columns(ledger: DataFrame) -> DataFrame:
    return ledger.select(*BALANCE_COLUMNS)


def posted_ledger(final_versions: DataFrame) -> DataFrame:
    """Final versions that count towards balances."""
    return final_versions.where(
        (F.col("status") == F.lit(POSTED)) & F.col("fox_id").isNotNull() & F.col("amount").isNotNull()
    )


def snapshot_dates(snapshot: DataFrame) -> list[dt.date]:
    """Distinct non-NULL snapshot dates, sorted: at most one per calendar day."""
    rows = snapshot.where(F.col("balance_date").isNotNull()).select("balance_date").distinct().collect()
    return sorted(r["balance_date"] for r in rows)


def daily_activity(posted: DataFrame) -> DataFrame:
    """Per (account, calendar day): exact posted sum and latest posting time."""
    return posted.groupBy("fox_id", F.to_date("created_at").alias("day")).agg(
        F.sum("amount").cast(M.MONEY_SUM).alias("amount"),
        F.max("created_at").alias("last_at"),
    )


def _date_array(dates: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates])


def build_snapshots(accounts: DataFrame, posted: DataFrame, dates: Sequence[str | dt.date]) -> DataFrame:
    """One row per (register account opened by the end of D, D) for each snapshot date D.

    ``balance`` is the exact sum of posted amounts created by the end of D
    (0.00 if none), ``max_transaction_created_at`` the latest such creation
    time, ``days_inactive`` the calendar days from that time's date to D.
    Postings of accounts missing from the register are ignored.
    """
    dates = sorted({as_date(d) for d in dates})
    if not dates:
        return accounts.sparkSession.createDataFrame([], DERIVED_SNAPSHOT)
    per_day = (
        daily_activity(posted.where(F.to_date("created_at") <= F.lit(dates[-1])))
        .withColumnRenamed("day", "balance_date")
        .withColumn("listed", F.lit(False))
    )
    register = accounts.where(F.col("fox_id").isNotNull()).select(
        "fox_id", F.to_date("created_at").alias("opened")
    )
    grid = register.select(
        "fox_id",
        F.explode(F.filter(_date_array(dates), lambda d: d >= F.col("opened"))).alias("balance_date"),
        F.lit(None).cast(M.MONEY_SUM).alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("last_at"),
        F.lit(True).alias("listed"),
    )
    # Activity rows and register rows of an account meet in one window,
    # activity first on the same date, so running sums read at a register row
    # cover everything up to its date; no join is needed. Activity of accounts
    # missing from the register has no register row and is dropped. A window
    # partition holds at most one row per active day and one per snapshot date.
    upto = (
        Window.partitionBy("fox_id")
        .orderBy("balance_date", "listed")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_day.unionByName(grid).select(
        "fox_id",
        "balance_date",
        "listed",
        F.sum("amount").over(upto).alias("balance"),
        F.max("last_at").over(upto).alias("max_transaction_created_at"),
    )
    return running.where(F.col("listed")).select(
        "fox_id",
        "balance_date",
        "max_transaction_created_at",
        days_since("max_transaction_created_at", F.col("balance_date")).alias("days_inactive"),
        F.coalesce(F.col("balance"), F.lit(0)).cast(M.MONEY).alias("balance"),
    )


def last_activity(posted: DataFrame, day: str | dt.date) -> DataFrame:
    """Per account with postings by the end of ``day``: last posting, count and days since."""
    return (
        posted.where(F.col("created_at") < end_of_day(day))
        .groupBy("fox_id")
        .agg(F.max("created_at").alias("last_transaction_at"), F.count(F.lit(1)).alias("posted_count"))
        .select(
            "fox_id",
            "last_transaction_at",
            "posted_count",
            days_since("last_transaction_at", date_literal(day)).cast(T.IntegerType()).alias("days_inactive"),
        )
    )
