"""Data-quality audits of the delivered snapshot and the band configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.functions import measures as M
from idlefunds.operators.accounts import normalized_status

SNAPSHOT_COLUMNS = ("fox_id", "balance_date", "max_transaction_created_at", "days_inactive", "balance", "loaded_at")


def _distinct_balances(balance: str = "balance"):
    """Distinct balance values in a group, a NULL balance counting as one value."""
    return F.countDistinct(balance) + F.max(F.col(balance).isNull().cast(T.IntegerType()))


def quality_profile(snapshot: DataFrame) -> DataFrame:
    """Per snapshot date (NULL date as its own row), row counts and each defect the report is sensitive to.

    Three aggregation levels, each on already-reduced data: distinct full rows
    (with multiplicity), then (account, date) keys, then dates.
    """
    full_rows = snapshot.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")

    def count_of(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0)))

    per_key = full_rows.groupBy("balance_date", "fox_id").agg(
        F.sum(c).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        _distinct_balances("balance").alias("balances"),
        count_of(F.col("fox_id").isNull()).alias("null_fox_id"),
        count_of(F.col("max_transaction_created_at").isNull()).alias("null_last_tx"),
        count_of(F.col("days_inactive").isNull()).alias("null_days_inactive"),
        count_of(F.col("balance").isNull()).alias("null_balance"),
        count_of(F.col("days_inactive") < -1).alias("below_band_range"),
        count_of(F.col("balance") < 0).alias("negative_balance"),
        count_of(F.col("balance") == 0).alias("zero_balance"),
    )
    restated = (
        F.col("fox_id").isNotNull() & F.col("balance_date").isNotNull() & (F.col("balances") > 1)
    )
    return per_key.groupBy("balance_date").agg(
        F.sum("rows").cast(T.LongType()).alias("rows"),
        F.sum("null_fox_id").cast(T.LongType()).alias("null_fox_id"),
        F.sum("null_last_tx").cast(T.LongType()).alias("null_last_tx"),
        F.sum("null_days_inactive").cast(T.LongType()).alias("null_days_inactive"),
        F.sum("null_balance").cast(T.LongType()).alias("null_balance"),
        (F.sum("rows") - F.sum("distinct_rows")).cast(T.LongType()).alias("repeated_rows"),
        M.count_where(restated).alias("restated_keys"),
        F.sum("below_band_range").cast(T.LongType()).alias("below_band_range"),
        F.sum("negative_balance").cast(T.LongType()).alias("negative_balance"),
        F.sum("zero_balance").cast(T.LongType()).alias("zero_balance"),
    )


def restatements(snapshot: DataFrame) -> DataFrame:
    """Accounts and dates delivered with more than one distinct balance: first versus latest.

    ``first_balance`` is the balance of the earliest load (ties: the least
    balance, NULL lowest); ``latest_balance`` that of the current version
    (greatest load time, ties as in the latest-row resolution).
    """
    keyed = snapshot.where(F.col("fox_id").isNotNull() & F.col("balance_date").isNotNull())
    latest_rank = F.struct("loaded_at", "balance", "max_transaction_created_at", "days_inactive")
    first_rank = F.struct("loaded_at", "balance", "max_transaction_created_at", "days_inactive")
    return (
        keyed.groupBy("fox_id", "balance_date")
        .agg(
            _distinct_balances("balance").alias("_balances"),
            F.min_by("balance", first_rank).alias("first_balance"),
            F.max_by("balance", latest_rank).alias("latest_balance"),
            F.countDistinct(F.struct("loaded_at", "balance")).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("latest_loaded_at"),
        )
        .where(F.col("_balances") > 1)
        .drop("_balances")
    )


def completeness(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per snapshot date: rows, register accounts opened by then, those missing, unknown and NULL ids.

    Missing accounts are counted as register-accounts-open minus matched
    snapshot accounts, so no (account x date) grid is ever built. Per-date
    results are bounded by the number of snapshot dates.
    """
    dated = snapshot.where(F.col("balance_date").isNotNull())
    per_date = dated.groupBy("balance_date").agg(
        F.count(F.lit(1)).alias("rows"),
        M.count_where(F.col("fox_id").isNull()).alias("null_ids"),
    )
    register = accounts.where(F.col("fox_id").isNotNull()).select(
        "fox_id", F.to_date("created_at").alias("opened"), F.lit(True).alias("known")
    )
    keys = dated.where(F.col("fox_id").isNotNull()).select("fox_id", "balance_date").distinct()
    matched = (
        keys.join(register, "fox_id", "left")
        .groupBy("balance_date")
        .agg(
            M.count_where(F.col("opened") <= F.col("balance_date")).alias("matched"),
            M.count_where(F.col("known").isNull()).alias("unknown_ids"),
        )
    )
    # Register accounts opened on or before each date: a running count over
    # opening days, read off at each snapshot date. Rows are calendar days.
    opened_per_day = register.where(F.col("opened").isNotNull()).groupBy("opened").agg(
        F.count(F.lit(1)).alias("opened_count")
    )
    dates = per_date.select(F.col("balance_date").alias("day"))
    timeline = (
        opened_per_day.select(F.col("opened").alias("day"), "opened_count")
        .unionByName(dates.select("day", F.lit(0).cast(T.LongType()).alias("opened_count")))
        .groupBy("day")
        .agg(F.sum("opened_count").alias("opened_count"))
        .repartition(1)
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_by_date = timeline.select(
        F.col("day").alias("balance_date"), F.sum("opened_count").over(running).cast(T.LongType()).alias("register_accounts")
    )
    return (
        per_date.join(open_by_date, "balance_date", "left")
        .join(matched, "balance_date", "left")
        .select(
            "balance_date",
            "rows",
            F.coalesce("register_accounts", F.lit(0)).cast(T.LongType()).alias("register_accounts"),
            (F.coalesce("register_accounts", F.lit(0)) - F.coalesce("matched", F.lit(0)))
            .cast(T.LongType())
            .alias("missing_accounts"),
            F.coalesce("unknown_ids", F.lit(0)).cast(T.LongType()).alias("unknown_ids"),
            "null_ids",
        )
    )


def normalized_accounts(accounts: DataFrame) -> DataFrame:
    """The register with status trimmed and lower-cased, and two consistency flags.

    ``status_known``: the status is active, blocked or closed.
    ``closed_consistent``: a closing time is present exactly when the status is closed.
    """
    status = normalized_status("account_status")
    is_closed = F.coalesce(status == F.lit("closed"), F.lit(False))
    return accounts.select(
        "fox_id",
        "created_at",
        "account_kind",
        status.alias("account_status"),
        "closed_at",
        "home_region",
        F.coalesce(status.isin("active", "blocked", "closed"), F.lit(False)).alias("status_known"),
        (F.col("closed_at").isNotNull() == is_closed).alias("closed_consistent"),
    )


def validate_band_sets(band_sets: DataFrame, first_day: int = -1) -> DataFrame:
    """Per band set: does it give every inactivity value from ``first_day`` up exactly one band?

    Works on band edges, not on days: each band adds +1 coverage at its first
    day and -1 after its last; a running sum over the sorted edges gives the
    coverage of each stretch between consecutive edges, and stretch lengths
    (clipped to the checked range) add up to the overlapping and uncovered
    day counts. Cost grows with the number of bands, never with the day range.
    """
    # Wide enough for the day after the last one that an edge can name.
    edge = lambda name: F.col(name).cast("bigint").alias(name)
    bands = band_sets.select("band_set", "band_label", edge("min_days"), edge("max_days"))
    per_set = bands.groupBy("band_set").agg(
        F.count(F.lit(1)).alias("bands"),
        F.min("min_days").alias("lowest_day"),
        F.max(F.col("max_days").isNull()).alias("open_ended"),
        F.least(F.lit(first_day).cast("bigint"), F.min("min_days")).alias("range_lo"),
        F.greatest(F.max("min_days"), F.max("max_days")).alias("range_hi"),
    )
    usable = bands.where(F.col("max_days").isNull() | (F.col("max_days") >= F.col("min_days")))
    edges = (
        usable.select("band_set", F.col("min_days").alias("pos"), F.lit(1).alias("delta"))
        .unionByName(
            usable.where(F.col("max_days").isNotNull()).select(
                "band_set", (F.col("max_days") + 1).alias("pos"), F.lit(-1).alias("delta")
            )
        )
        .unionByName(per_set.select("band_set", F.col("range_lo").alias("pos"), F.lit(0).alias("delta")))
        .unionByName(per_set.select("band_set", (F.col("range_hi") + 1).alias("pos"), F.lit(0).alias("delta")))
        .groupBy("band_set", "pos")
        .agg(F.sum("delta").alias("delta"))
    )
    in_order = Window.partitionBy("band_set").orderBy("pos")
    stretches = edges.select(
        "band_set",
        F.col("pos").alias("start"),
        (F.lead("pos").over(in_order) - 1).alias("end"),
        F.sum("delta").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("coverage"),
    ).join(per_set.select("band_set", "range_lo", "range_hi"), "band_set")

    def clipped_length(lo):
        length = F.least(F.col("end"), F.col("range_hi")) - F.greatest(F.col("start"), lo) + 1
        return F.when(length > 0, length).otherwise(F.lit(0))

    counts = stretches.where(F.col("end").isNotNull()).groupBy("band_set").agg(
        F.sum(F.when(F.col("coverage") > 1, clipped_length(F.col("range_lo"))).otherwise(0)).alias("overlapping_days"),
        F.sum(
            F.when(F.col("coverage") == 0, clipped_length(F.greatest(F.col("range_lo"), F.lit(first_day)))).otherwise(0)
        ).alias("uncovered_days"),
    )
    result = per_set.join(counts, "band_set", "left").select(
        "band_set",
        "bands",
        F.col("lowest_day").cast(T.IntegerType()).alias("lowest_day"),
        "open_ended",
        F.coalesce("overlapping_days", F.lit(0)).cast(T.LongType()).alias("overlapping_days"),
        F.coalesce("uncovered_days", F.lit(0)).cast(T.LongType()).alias("uncovered_days"),
    )
    return result.withColumn(
        "valid",
        (F.col("overlapping_days") == 0)
        & (F.col("uncovered_days") == 0)
        & (F.col("lowest_day") <= F.lit(first_day))
        & F.col("open_ended"),
    )
