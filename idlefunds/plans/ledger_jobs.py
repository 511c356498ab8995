"""Jobs over the raw ledger feed: ingestion, totals, audits and derived snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.functions import measures as M
from idlefunds.functions.dates import as_date, date_literal, days_since, end_of_day
from idlefunds.operators.dedup import final_ledger_versions, latest_snapshot_rows
from idlefunds.operators.ledger import POSTED, daily_activity
from idlefunds.plans.tables_out import write_table
from idlefunds.session import ensure_checkpoint_dir


def ingest_ledger(ledger: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write the current ledger (partitioned by created date) and its quarantine; return the written rows.

    The final versions are checkpointed once and both outputs are written
    from that copy, so the version resolution runs once. Partitions are
    replaced on rerun, never appended to, so reruns and restarts do not
    duplicate transactions.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    final = final_ledger_versions(ledger).checkpoint()
    reason = F.when(F.col("fox_id").isNull(), F.lit("null_fox_id")).when(
        F.col("amount").isNull(), F.lit("null_amount")
    )
    good = final.where(F.col("fox_id").isNotNull() & F.col("amount").isNotNull())
    bad = final.withColumn("reason", reason).where(F.col("reason").isNotNull())
    write_table(good.withColumn("created_date", F.to_date("created_at")), target, partition_by="created_date")
    write_table(bad, quarantine)
    return good.select(*ledger.columns)


def daily_totals(posted: DataFrame) -> DataFrame:
    """Per (created date, type): transactions, distinct accounts, credits, debits and net, exact."""
    return (
        posted.groupBy(F.to_date("created_at").alias("created_date"), "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.countDistinct("fox_id").alias("accounts"),
            M.sum_or_zero(F.when(F.col("amount") > 0, F.col("amount"))).alias("credit_total"),
            M.sum_or_zero(F.when(F.col("amount") < 0, F.col("amount"))).alias("debit_total"),
        )
        .withColumn("net_total", (F.col("credit_total") + F.col("debit_total")).cast(M.MONEY_SUM))
    )


def late_deliveries(ledger: DataFrame) -> DataFrame:
    """Per created date, deliveries and those that arrived more than 24 hours late."""
    late = F.col("ingested_at") > F.col("created_at") + F.expr("INTERVAL 24 HOURS")
    delay = F.expr("timestampdiff(SECOND, created_at, ingested_at)")
    return ledger.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        M.count_where(late).alias("late_deliveries"),
        M.sum_or_zero(F.when(late & (F.col("status") == F.lit(POSTED)), F.col("amount"))).alias("late_amount"),
        F.max(delay).cast(T.LongType()).alias("max_delay_seconds"),
    )


def orphan_transactions(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Final versions booked to no account or to accounts missing from the register, per account.

    Final versions are aggregated per account before they meet the register,
    so a hot account is one row by the time the anti-join shuffles.
    """
    per_account = (
        final_ledger_versions(ledger)
        .groupBy("fox_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            M.sum_or_zero(F.when(F.col("status") == F.lit(POSTED), F.col("amount"))).alias("posted_total"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )
    # An anti-join keeps the one row without an account, as it matches nothing.
    return per_account.join(accounts.select("fox_id"), "fox_id", "left_anti")


def inactivity_gaps(posted: DataFrame, day: str | dt.date) -> DataFrame:
    """Per account: longest quiet period up to ``day`` (including the current one).

    Works on distinct transaction days per account (a calendar-bounded list
    per account), so the per-account window never grows with volume.
    """
    target = date_literal(day)
    days = (
        posted.where(F.col("created_at") < end_of_day(day))
        .select("fox_id", F.to_date("created_at").alias("day"))
        .distinct()
    )
    in_order = Window.partitionBy("fox_id").orderBy("day")
    gaps = days.select("fox_id", "day", F.datediff("day", F.lag("day").over(in_order)).alias("gap"))
    per_account = gaps.groupBy("fox_id").agg(
        F.max("gap").alias("past_gap"),
        F.min_by("day", F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), F.col("day")))).alias("past_gap_day"),
        F.max("day").alias("last_day"),
    )
    current = F.datediff(target, F.col("last_day"))
    past_wins = F.col("past_gap").isNotNull() & (F.col("past_gap") >= current)
    return per_account.select(
        "fox_id",
        F.when(past_wins, F.col("past_gap")).otherwise(current).cast(T.IntegerType()).alias("longest_gap_days"),
        current.cast(T.IntegerType()).alias("current_gap_days"),
        F.when(past_wins, F.col("past_gap_day")).alias("gap_ended_at"),
    )


def reconcile(snapshot: DataFrame, derived: DataFrame, day: str | dt.date) -> DataFrame:
    """Accounts whose delivered and ledger-derived rows for ``day`` differ, or exist on one side only."""
    left = latest_snapshot_rows(snapshot.where(F.col("balance_date") == date_literal(day))).select(
        "fox_id", F.col("balance").alias("snapshot_balance"), F.col("max_transaction_created_at").alias("l_tx"),
        F.lit(True).alias("l_in"),
    )
    right = derived.where(F.col("balance_date") == date_literal(day)).select(
        "fox_id", F.col("balance").alias("ledger_balance"), F.col("max_transaction_created_at").alias("r_tx"),
        F.lit(True).alias("r_in"),
    )
    both = left.join(right, "fox_id", "full")
    outcome = (
        F.when(F.col("r_in").isNull(), F.lit("only_snapshot"))
        .when(F.col("l_in").isNull(), F.lit("only_ledger"))
        .when(~F.col("snapshot_balance").eqNullSafe(F.col("ledger_balance")), F.lit("balance_mismatch"))
    )
    return (
        both.select(
            "fox_id",
            outcome.alias("outcome"),
            "snapshot_balance",
            "ledger_balance",
            (F.col("snapshot_balance") - F.col("ledger_balance")).cast(T.DecimalType(20, 2)).alias("difference"),
            F.when(F.col("l_in") & F.col("r_in"), ~F.col("l_tx").eqNullSafe(F.col("r_tx"))).alias("last_tx_differs"),
        )
        .where(F.col("outcome").isNotNull())
    )


STATE = "fox_id bigint, opened date, balance decimal(29,2), max_transaction_created_at timestamp_ntz, balance_date date"


def roll_forward(
    spark: SparkSession,
    accounts: DataFrame,
    posted: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    target: str,
) -> DataFrame:
    """Daily snapshots from ``start`` + 1 through ``end``, each from the previous day's state.

    The ledger is read once and reduced to per (account, day) activity; the
    state as of ``start`` sums the days up to it, and each step adds one
    day's activity to the previous state. Every day's state is written to ``target`` before the
    next step reads it back, so lineage stays one step deep; a day's partition
    becomes visible only when its write commits, so a rerun finds the finished
    days there and resumes after the last one. The state
    carries register accounts not yet opened (with any postings dated before
    their opening), so each day equals the direct derivation for that date;
    only opened accounts are returned.
    """
    start, end = as_date(start), as_date(end)
    state_path = f"{target}/state"
    days = [start + dt.timedelta(days=i) for i in range(1, (end - start).days + 1)]
    register = accounts.where(F.col("fox_id").isNotNull()).select(
        "fox_id", F.to_date("created_at").alias("opened")
    )

    done = _finished_days(spark, state_path)
    pending = [d for d in days if d not in done]
    if pending:
        resume_from = max([d for d in done if d < pending[0]], default=None)
        # One pass over the ledger: per (account, day) activity up to ``end``,
        # checkpointed; the starting state and each day's postings come from it.
        ensure_checkpoint_dir(spark)
        daily = daily_activity(posted.where(F.col("created_at") < end_of_day(end))).checkpoint()
        if resume_from is None:
            state = _initial_state(register, daily, start)
        else:
            state = _read_state(spark, state_path, resume_from)
        activity_path = f"{target}/activity"
        write_table(daily.where(F.col("day") > F.lit(start)), activity_path, partition_by="day")
        for day in pending:
            todays = spark.read.schema("fox_id bigint, amount decimal(29,2), last_at timestamp_ntz, day date").parquet(activity_path).where(F.col("day") == F.lit(day)).select(
                "fox_id", "amount", "last_at"
            )
            step = state.join(todays, "fox_id", "left").select(
                "fox_id",
                "opened",
                (F.col("balance") + F.coalesce(F.col("amount"), F.lit(0))).cast(M.MONEY_SUM).alias("balance"),
                F.greatest("max_transaction_created_at", "last_at").alias("max_transaction_created_at"),
                F.lit(day).alias("balance_date"),
            )
            write_table(step, state_path, partition_by="balance_date", rebalance=False)
            state = _read_state(spark, state_path, day)
    out = spark.read.schema(STATE).parquet(state_path).where(F.col("balance_date").isin(days))
    return out.where(F.col("opened") <= F.col("balance_date")).select(
        "fox_id",
        "balance_date",
        "max_transaction_created_at",
        days_since("max_transaction_created_at", F.col("balance_date")).alias("days_inactive"),
        F.col("balance").cast(M.MONEY).alias("balance"),
    )


def _initial_state(register: DataFrame, daily: DataFrame, start: dt.date) -> DataFrame:
    """Register accounts with their totals up to the end of ``start`` (from per-day activity)."""
    totals = (
        daily.where(F.col("day") <= F.lit(start))
        .groupBy("fox_id")
        .agg(F.sum("amount").cast(M.MONEY_SUM).alias("balance"), F.max("last_at").alias("max_transaction_created_at"))
    )
    return register.join(totals, "fox_id", "left").select(
        "fox_id",
        "opened",
        F.coalesce("balance", F.lit(0).cast(M.MONEY_SUM)).alias("balance"),
        "max_transaction_created_at",
    )


def _read_state(spark: SparkSession, state_path: str, day: dt.date) -> DataFrame:
    return (
        spark.read.schema(STATE).parquet(state_path)
        .where(F.col("balance_date") == F.lit(day))
        .select("fox_id", "opened", F.col("balance").cast(M.MONEY_SUM).alias("balance"), "max_transaction_created_at")
    )


def _finished_days(spark: SparkSession, state_path: str) -> set[dt.date]:
    """Days whose state partition is committed (partitions appear only when their write commits)."""
    try:
        return {r["balance_date"] for r in spark.read.parquet(state_path).select("balance_date").distinct().collect()}
    except Exception as exc:  # a first run has no state table yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise
