"""Row-level and per-date views of the delivered snapshot built on the report's rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.functions import measures as M
from idlefunds.functions.bands import DEFAULT_BANDS, DORMANT_LABEL, Band, band_label
from idlefunds.functions.dates import date_literal, days_since
from idlefunds.operators.accounts import normalized_status, with_account_attributes
from idlefunds.operators.dedup import latest_snapshot_rows
from idlefunds.operators.eligibility import eligible_rows
from idlefunds.plans.report import band_aggregates, labelled_rows


def account_band_assignment(snapshot: DataFrame, day: str | dt.date, bands: tuple[Band, ...] = DEFAULT_BANDS) -> DataFrame:
    """Every eligible row with its band and funded flag, for account-level follow-up."""
    return eligible_rows(snapshot, day).select(
        "fox_id",
        "days_inactive",
        "balance",
        band_label("days_inactive", bands).alias("categoria"),
        M.is_funded("balance").alias("funded"),
    )


def unbanded_rows(snapshot: DataFrame, day: str | dt.date) -> DataFrame:
    """Eligible rows the standard bands cannot place, with the reason."""
    return (
        eligible_rows(snapshot, day)
        .where(band_label("days_inactive", DEFAULT_BANDS).isNull())
        .select(
            "fox_id",
            "days_inactive",
            "balance",
            "max_transaction_created_at",
            F.when(F.col("days_inactive").isNull(), F.lit("days_inactive_null"))
            .otherwise(F.lit("below_range"))
            .alias("reason"),
        )
    )


def days_inactive_mismatches(snapshot: DataFrame) -> DataFrame:
    """Rows whose delivered ``days_inactive`` differs from date minus last-transaction date."""
    expected = days_since("max_transaction_created_at", F.col("balance_date"))
    return (
        snapshot.where(
            F.col("balance_date").isNotNull()
            & F.col("max_transaction_created_at").isNotNull()
            & F.col("days_inactive").isNotNull()
        )
        .select("fox_id", "balance_date", "max_transaction_created_at", "days_inactive", expected.alias("expected_days"))
        .where(F.col("days_inactive") != F.col("expected_days"))
        .withColumn("difference", (F.col("days_inactive") - F.col("expected_days")).cast(T.IntegerType()))
    )


def never_transacted_balances(snapshot: DataFrame) -> DataFrame:
    """Per date, the rows the report leaves out because the account never transacted."""
    return (
        snapshot.where(F.col("balance_date").isNotNull() & F.col("max_transaction_created_at").isNull())
        .groupBy("balance_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            M.count_where(M.is_funded("balance")).alias("funded_rows"),
            M.sum_balance("balance").alias("balance_total"),
        )
    )


def inactivity_histogram(snapshot: DataFrame, day: str | dt.date, width: int = 30) -> DataFrame:
    """Eligible rows per ``width``-day inactivity bucket (floored, so -1 falls in -width)."""
    bucket = (F.floor(F.col("days_inactive") / F.lit(width)) * F.lit(width)).cast(T.IntegerType())
    return (
        eligible_rows(snapshot, day)
        .where(F.col("days_inactive").isNotNull())
        .groupBy(bucket.alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            M.count_where(M.is_funded("balance")).alias("funded_rows"),
            M.sum_balance("balance").alias("balance_total"),
        )
    )


def threshold_sweep(snapshot: DataFrame, day: str | dt.date, step: int = 30, count: int = 25) -> DataFrame:
    """Users, funded users and money beyond each threshold 0, step, ..., (count-1)*step.

    A row with ``d`` inactive days lies beyond every threshold below ``d``,
    i.e. thresholds ``0 .. min(count-1, ceil(d/step)-1)``. Rows are aggregated
    once per that last index, then a suffix sum over the ``count`` thresholds
    gives each threshold's figures. One pass over the data, no join of rows
    against thresholds.
    """
    spark = snapshot.sparkSession
    last_index = F.least(F.ceil(F.col("days_inactive") / F.lit(step)) - F.lit(1), F.lit(count - 1)).cast(
        T.IntegerType()
    )
    per_index = (
        eligible_rows(snapshot, day)
        .where(F.col("days_inactive").isNotNull())
        .select(last_index.alias("idx"), "fox_id", "balance")
        .where(F.col("idx") >= 0)
        .groupBy("idx")
        .agg(
            M.count_users("fox_id").alias("u"),
            M.count_funded_users("fox_id", "balance").alias("f"),
            M.sum_balance("balance").alias("b"),
        )
    )
    thresholds = spark.range(count).select(F.col("id").cast(T.IntegerType()).alias("idx"))
    from_top = Window.orderBy(F.col("idx").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = thresholds.join(per_index, "idx", "left").repartition(1)
    return joined.select(
        (F.col("idx") * F.lit(step)).cast(T.IntegerType()).alias("threshold_days"),
        F.sum(F.coalesce("u", F.lit(0))).over(from_top).cast(T.LongType()).alias("users"),
        F.sum(F.coalesce("f", F.lit(0))).over(from_top).cast(T.LongType()).alias("funded_users"),
        F.coalesce(F.sum("b").over(from_top), F.lit(0)).cast(M.MONEY_SUM).alias("balance_total"),
    )


def dormant_balance_trend(snapshot: DataFrame, label: str = DORMANT_LABEL) -> DataFrame:
    """Per snapshot date, users and exact money in band ``label`` and the change since the previous date."""
    in_band = (
        F.col("max_transaction_created_at").isNotNull()
        & (band_label("days_inactive", DEFAULT_BANDS) == F.lit(label))
    )
    per_date = (
        snapshot.where(F.col("balance_date").isNotNull())
        .groupBy("balance_date")
        .agg(
            F.count(F.when(in_band, F.col("fox_id"))).alias("dormant_users"),
            M.sum_or_zero(F.when(in_band, F.col("balance"))).alias("dormant_balance"),
        )
    )
    # One row per snapshot date: the calendar bounds this window's single partition.
    by_date = Window.orderBy("balance_date")
    return per_date.repartition(1).select(
        "balance_date",
        "dormant_users",
        "dormant_balance",
        (F.col("dormant_balance") - F.lag("dormant_balance").over(by_date)).cast(T.DecimalType(30, 2)).alias("change"),
    )


def top_dormant_balances(snapshot: DataFrame, day: str | dt.date, k: int = 100, min_days: int = 361) -> DataFrame:
    """The ``k`` largest balances among accounts at least ``min_days`` inactive on ``day``.

    Each account counts once, by its largest balance (then most inactive
    days). ``orderBy().limit()`` runs as a per-task top-k merged on one task,
    so only ``k`` rows per task move.
    """
    best = (
        eligible_rows(snapshot, day)
        .where(
            (F.col("days_inactive") >= F.lit(min_days))
            & F.col("fox_id").isNotNull()
            & F.col("balance").isNotNull()
        )
        .groupBy("fox_id")
        .agg(F.max(F.struct("balance", "days_inactive")).alias("best"))
        .select("fox_id", "best.balance", "best.days_inactive")
    )
    top = best.orderBy(F.col("balance").desc(), F.col("fox_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("balance").desc(), F.col("fox_id").asc()))
    return top.select(rank.cast(T.IntegerType()).alias("rank"), "fox_id", "balance", "days_inactive")


def dormant_funded_accounts(snapshot: DataFrame, accounts: DataFrame, day: str | dt.date, min_days: int = 361) -> DataFrame:
    """Funded accounts inactive at least ``min_days`` on ``day``, with register attributes."""
    rows = (
        latest_snapshot_rows(snapshot.where(F.col("balance_date") == date_literal(day)))
        .where(
            F.col("max_transaction_created_at").isNotNull()
            & (F.col("days_inactive") >= F.lit(min_days))
            & M.is_funded("balance")
        )
        .select("fox_id", "balance", "days_inactive", "max_transaction_created_at")
    )
    return with_account_attributes(
        rows,
        accounts,
        {"account_kind": F.col("account_kind"), "account_status": normalized_status("account_status")},
    )


def approx_distinct_users(snapshot: DataFrame, day: str | dt.date, rsd: float = 0.01) -> DataFrame:
    """Per band: exact id rows and a HyperLogLog++ estimate of distinct accounts."""
    return (
        labelled_rows(snapshot, day)
        .groupBy("categoria")
        .agg(
            M.count_users("fox_id").alias("rows"),
            F.approx_count_distinct("fox_id", rsd).cast(T.DoubleType()).alias("distinct_users"),
        )
    )


def approx_balance_quantiles(snapshot: DataFrame, day: str | dt.date, accuracy: int = 10000) -> DataFrame:
    """Per band: approximate median, 90th and 99th percentile balance.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    rank error stays within ``n / accuracy`` without sorting any band.
    """
    q = F.percentile_approx("balance", [0.5, 0.9, 0.99], accuracy)
    return (
        labelled_rows(snapshot, day)
        .where(F.col("balance").isNotNull())
        .groupBy("categoria")
        .agg(F.count("balance").alias("n"), q.alias("q"))
        .select(
            "categoria",
            "n",
            F.col("q")[0].cast(M.MONEY).alias("p50"),
            F.col("q")[1].cast(M.MONEY).alias("p90"),
            F.col("q")[2].cast(M.MONEY).alias("p99"),
        )
    )


def report_by_account_attribute(snapshot: DataFrame, accounts: DataFrame, day: str | dt.date, name: str, expr) -> DataFrame:
    """The report split by one register attribute (NULL for unknown accounts), bigint totals, NULL on zero.

    Rows are first reduced to one per (account, band) with partial counts and
    sums, so repeated rows of an account collapse before the join with the
    register; the per-band measures are then re-added per attribute value.
    """
    per_account = band_aggregates(labelled_rows(snapshot, day), by=("fox_id",))
    rows = with_account_attributes(per_account, accounts, {name: expr})
    aggregates = rows.groupBy(name, "categoria").agg(
        F.sum("total_usuarios").cast(T.LongType()).alias("total_usuarios"),
        F.sum("usuarios_com_saldo").cast(T.LongType()).alias("usuarios_com_saldo"),
        F.sum("balance_sum").cast(M.MONEY_SUM).alias("balance_sum"),
    )
    return aggregates.select(
        name,
        "categoria",
        "total_usuarios",
        "usuarios_com_saldo",
        M.rounded_total("balance_sum", "bigint").alias("saldo_total"),
        M.balance_per_funded_user("balance_sum", "usuarios_com_saldo", "null").alias("saldo_medio"),
    )


def dormant_balance_by_region(snapshot: DataFrame, accounts: DataFrame, label: str = DORMANT_LABEL) -> DataFrame:
    """Per snapshot date and home region: users and exact money in band ``label``.

    Band rows are reduced to one per (account, date) before the register join,
    so repeated rows and hot accounts collapse inside each task; rows without
    an account id (or with an unknown one) report under a NULL region.
    """
    in_band = eligible_rows(snapshot, None).where(band_label("days_inactive", DEFAULT_BANDS) == F.lit(label))
    per_account = in_band.groupBy("fox_id", "balance_date").agg(
        M.count_users("fox_id").alias("users"),
        M.sum_balance("balance").alias("money"),
    )
    located = with_account_attributes(per_account, accounts, {"home_region": F.col("home_region")})
    return located.groupBy("balance_date", "home_region").agg(
        F.sum("users").cast(T.LongType()).alias("dormant_users"),
        M.sum_or_zero(F.col("money")).alias("dormant_balance"),
    )
