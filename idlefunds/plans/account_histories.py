"""Account histories from the posted ledger: statements, band history and cohorts.

An account's history is a sequence, but a long one never has to be in one task:
totals per account and calendar day tell every day's starting balance, and the
transactions of a day are then ordered among themselves. A settlement account
with a large share of the ledger is thus spread over its days. Other windows over
whole accounts hold one row per day with a posting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlefunds.functions import measures as M
from idlefunds.functions.bands import DEFAULT_BANDS, Band
from idlefunds.functions.dates import as_date, date_literal, end_of_day
from idlefunds.operators.dedup import latest_snapshot_rows
from idlefunds.operators.ledger import daily_activity
from idlefunds.session import ensure_checkpoint_dir


#: Accounts with more than one line in this many are split by day, so there are never more such accounts.
MOST_BUSY_ACCOUNTS = 10_000


def busy_accounts(lines: DataFrame) -> DataFrame:
    """Accounts that hold more than a ten-thousandth of all ``lines``."""
    counts = lines.groupBy("fox_id").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(total), F.col("n") * MOST_BUSY_ACCOUNTS > F.col("total")).select("fox_id", F.lit(True).alias("busy"))


def statements(posted: DataFrame) -> DataFrame:
    """Every posted transaction with its place in the account's history and the exact balance after it.

    Lines are ordered by creation time, then transaction id. Those without a
    time count as an account's first, but are left out. The posted ledger is
    written to the checkpoint folder once, as the busy accounts, their totals
    per day and the lines are taken from it. Only busy accounts are split by
    day and need a starting balance for each.
    """
    ensure_checkpoint_dir(posted.sparkSession)
    lines = posted.select("fox_id", "transaction_id", "created_at", "transaction_type", "amount").checkpoint()
    busy = F.broadcast(busy_accounts(lines))
    day = F.to_date("created_at").alias("day")
    per_day = lines.join(busy, "fox_id").groupBy("fox_id", day).agg(F.count("*").alias("n"), F.sum("amount").cast(M.MONEY_SUM).alias("total"))
    earlier = Window.partitionBy("fox_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = per_day.select(
        F.col("fox_id").alias("account"),
        F.col("day").alias("of_day"),
        F.sum("n").over(earlier).alias("lines_before"),
        F.sum("total").over(earlier).alias("balance_before"),
    )
    # The day is NULL for accounts that stay whole.
    parts = lines.join(busy, "fox_id", "left").select(*lines.columns, F.when(F.col("busy"), day).alias("day"))
    within = Window.partitionBy("fox_id", "day").orderBy("created_at", "transaction_id")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = parts.select("*", F.row_number().over(within).alias("place"), F.sum("amount").over(upto).alias("moved"))
    joined = placed.join(start, (F.col("fox_id") == F.col("account")) & (F.col("day") == F.col("of_day")), "left")
    return joined.where(F.col("created_at").isNotNull()).select(
        "fox_id",
        (F.coalesce("lines_before", F.lit(0)) + F.col("place")).alias("line_no"),
        "transaction_id",
        "created_at",
        "transaction_type",
        "amount",
        (F.coalesce("balance_before", F.lit(0)) + F.col("moved")).cast(M.MONEY_SUM).alias("balance_after"),
    )


def quiet_periods(posted: DataFrame, day: str | dt.date) -> DataFrame:
    """Per account and day with postings up to ``day``: ``next_day`` with any (NULL: none yet) and the balance until then.

    ``first_day`` is the account's first day with a posting.
    """
    in_order = Window.partitionBy("fox_id").orderBy("day")
    return daily_activity(posted.where(F.col("created_at") < end_of_day(day))).select(
        "fox_id",
        "day",
        F.lead("day").over(in_order).alias("next_day"),
        F.first("day").over(in_order).alias("first_day"),
        F.sum("amount").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(M.MONEY_SUM).alias("balance"),
    )


def band_history(posted: DataFrame, day: str | dt.date, bands: Sequence[Band] = DEFAULT_BANDS) -> DataFrame:
    """When each account entered and left every inactivity band, from its first posting to ``day``.

    Each quiet period is cut where it passes into the next band. Periods too
    short to leave the first band continue one run of it. Days that no band
    holds are left out.
    """
    end = date_literal(day)
    # The band of a day with a posting; a transaction ends every other band.
    [active] = [band for band in bands if band.min_days <= 0 and (band.max_days is None or band.max_days >= 0)]
    stays = F.datediff("next_day", "day") <= F.lit(active.max_days) + 1 if active.max_days is not None else F.col("next_day").isNotNull()
    left = quiet_periods(posted, day).where(~F.coalesce(stays, F.lit(False)))
    in_order = Window.partitionBy("fox_id").orderBy("day")
    runs = left.select(
        "fox_id",
        "day",
        F.coalesce(F.lag("next_day").over(in_order), F.col("first_day")).alias("back_on"),
        F.coalesce(F.date_sub("next_day", 1), end).alias("quiet_until"),
        "balance",
    )

    def part(band: Band) -> Column:
        first = F.col("back_on") if band is active else F.date_add("day", band.min_days)
        last = F.col("quiet_until") if band.max_days is None else F.least(F.col("quiet_until"), F.date_add("day", band.max_days))
        return F.struct(F.lit(band.label).alias("categoria"), first.alias("first_day"), last.alias("last_day"))

    parts = runs.select("fox_id", F.explode(F.array(*[part(band) for band in bands])).alias("part"), F.col("balance").alias("balance_end"))
    return parts.select("fox_id", "part.*", "balance_end").where("first_day <= last_day")


def wakeups(posted: DataFrame, quiet_days: int = 360, by: Sequence[str] = ()) -> DataFrame:
    """Transactions that come more than ``quiet_days`` days after the account's preceding one, with the balance until then.

    No quiet period fits between two days of a span of ``quiet_days`` + 1 days,
    so only the first transaction of such a span can be one, and accounts are
    reduced to one row per span with postings. Columns ``by``, the same for all
    rows of an account, are kept.
    """
    first = F.min(F.struct("created_at", "transaction_id", "transaction_type", "channel", "amount"))
    span = F.floor(F.unix_date(F.to_date("created_at")) / (quiet_days + 1)).alias("span")
    per_span = posted.groupBy(*by, "fox_id", span).agg(first.alias("first"), F.max("created_at").alias("last_at"), F.sum("amount").alias("total"))
    in_order = Window.partitionBy(*by, "fox_id").orderBy("span")
    before = F.sum("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    days = F.datediff(F.to_date("first.created_at"), F.to_date(F.lag("last_at").over(in_order)))
    quiet = per_span.withColumn("quiet_days", days).withColumn("balance_before", before.cast(M.MONEY_SUM))
    return quiet.where(F.col("quiet_days") > quiet_days).select(
        *by, "first.transaction_id", "fox_id", "first.created_at", "quiet_days", "first.transaction_type", "first.channel", "first.amount", "balance_before"
    )


def retention_curve(accounts: DataFrame, posted: DataFrame, last_month: str | dt.date) -> DataFrame:
    """Per month of account opening and later month up to ``last_month``: accounts used in it and the money they hold at its end.

    Months without activity are included. Postings dated before an account's
    opening count towards its balance. Postings are reduced to one row per
    account and month before they meet the register.
    """
    last = F.lit(as_date(last_month).replace(day=1))
    month = F.trunc("created_at", "month")
    register = accounts.where(F.col("fox_id").isNotNull()).select("fox_id", month.alias("cohort_month")).where(F.col("cohort_month") <= last)
    monthly = posted.groupBy("fox_id", month.alias("month")).agg(F.sum("amount").cast(M.MONEY_SUM).alias("amount")).where(F.col("month") <= last)
    used = register.join(monthly, "fox_id").groupBy("cohort_month", "month").agg(F.count("*").alias("active"), F.sum("amount").alias("amount"))
    sizes = register.groupBy("cohort_month").agg(F.count("*").alias("accounts"))
    grid = sizes.select("cohort_month", "accounts", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month"))
    # One row per cohort and month: what was posted before the opening month stands in front.
    upto = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = grid.join(used, ["cohort_month", "month"], "full").withColumn("balance", F.sum("amount").over(upto))
    active = F.coalesce("active", F.lit(0)).cast("bigint")
    return both.where(F.col("accounts").isNotNull()).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since_opening"),
        "accounts",
        active.alias("active_accounts"),
        (active / F.col("accounts")).alias("active_share"),
        F.coalesce("balance", F.lit(0)).cast(M.MONEY_SUM).alias("balance_total"),
    )


def closed_with_balance(snapshot: DataFrame, accounts: DataFrame, day: str | dt.date) -> DataFrame:
    """Accounts closed by the end of ``day`` whose current snapshot row for it holds or owes money."""
    current = latest_snapshot_rows(snapshot.where(F.col("balance_date") == date_literal(day))).where("balance != 0")
    closed = accounts.where(F.col("closed_at") < end_of_day(day)).select("fox_id", "account_kind", "closed_at")
    return current.join(closed, "fox_id").select(
        "fox_id",
        "account_kind",
        "closed_at",
        "balance",
        "max_transaction_created_at",
        F.coalesce(F.col("max_transaction_created_at") > F.col("closed_at"), F.lit(False)).alias("used_after_closing"),
    )
