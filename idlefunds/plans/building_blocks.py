"""Each building block of the inactivity report applied on its own to the whole snapshot table.

These expose the exact expressions the report composes (the same functions,
not copies), one per step, so each step can be inspected, tested and reused:
the scan, projections, filters, predicates, band label, grouping, each
measure, each rounding cast, and the ordering. Row-level blocks return the
account id, the snapshot date and the columns the step produces; aggregate
blocks return the band and the measure, over the report day's eligible rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.functions import measures as M
from idlefunds.functions.bands import DEFAULT_BANDS, band_label
from idlefunds.functions.dates import date_literal
from idlefunds.operators.eligibility import eligible_rows, has_transacted, on_date
from idlefunds.plans.report import band_aggregates, finish_report, labelled_rows, order_report
from idlefunds.sources.tables import read_snapshot

REPORT_DAY = "2022-05-29"


def _per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_aggregates(labelled_rows(read_snapshot(spark, data_dir), REPORT_DAY))


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot table read under its declared schema."""
    return read_snapshot(spark, data_dir)


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed, named columns for every row: band label and funded id."""
    return read_snapshot(spark, data_dir).select(
        "fox_id",
        "balance_date",
        band_label("days_inactive", DEFAULT_BANDS).alias("categoria"),
        M.funded_id("fox_id", "balance").alias("funded_fox_id"),
    )


def filter_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated the report day (a NULL date never matches)."""
    return read_snapshot(spark, data_dir).where(on_date(REPORT_DAY)).select("fox_id", "balance_date")


def filter_has_transacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of accounts that transacted at least once, whatever their balance."""
    return (
        read_snapshot(spark, data_dir)
        .where(has_transacted())
        .select("fox_id", "balance_date", "max_transaction_created_at")
    )


def filter_eligible_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the report counts: dated the report day and transacted."""
    return eligible_rows(read_snapshot(spark, data_dir), REPORT_DAY).select(
        "fox_id", "balance_date", "max_transaction_created_at"
    )


def inactivity_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three inclusive range tests of the bounded bands, for every row."""
    bounded = DEFAULT_BANDS[:3]
    return read_snapshot(spark, data_dir).select(
        "fox_id",
        "balance_date",
        "days_inactive",
        *[band.contains(F.col("days_inactive")).alias(f"in_band_{i}") for i, band in enumerate(bounded, start=1)],
    )


def threshold_greater_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict comparisons: more than 360 days inactive, balance above zero."""
    return read_snapshot(spark, data_dir).select(
        "fox_id",
        "balance_date",
        "days_inactive",
        "balance",
        (F.col("days_inactive") > F.lit(360)).alias("over_360_days"),
        M.is_funded("balance").alias("funded"),
    )


def inactivity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band label of every row (NULL when no band matches)."""
    return read_snapshot(spark, data_dir).select(
        "fox_id", "balance_date", "days_inactive", band_label("days_inactive", DEFAULT_BANDS).alias("categoria")
    )


def funded_id_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account id when the balance is above zero, else NULL, for every row."""
    return read_snapshot(spark, data_dir).select(
        "fox_id", "balance_date", "balance", M.funded_id("fox_id", "balance").alias("funded_fox_id")
    )


def cast_date_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row compared with the report day given as ISO text and cast to a date."""
    return read_snapshot(spark, data_dir).select(
        "fox_id",
        "balance_date",
        date_literal(REPORT_DAY).alias("report_day"),
        (F.col("balance_date") == F.lit(REPORT_DAY).cast("date")).alias("on_report_day"),
    )


def group_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows of the report day per band, the NULL band included."""
    rows = labelled_rows(read_snapshot(spark, data_dir), REPORT_DAY)
    return rows.groupBy("categoria").agg(F.count(F.lit(1)).alias("rows"))


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an account id per band (repeats count each time)."""
    return _per_band(spark, data_dir).select("categoria", "total_usuarios")


def count_funded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an account id and a balance above zero per band."""
    return _per_band(spark, data_dir).select("categoria", "usuarios_com_saldo")


def sum_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of balances per band (overdrafts included, NULLs skipped)."""
    return _per_band(spark, data_dir).select("categoria", F.col("balance_sum").alias("saldo_total_exact"))


def balance_per_funded_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact band total divided by the funded count, rounded half away from zero to cents."""
    return _per_band(spark, data_dir).select(
        "categoria", M.balance_per_funded_user("balance_sum", "usuarios_com_saldo").alias("saldo_medio")
    )


def cast_total_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band totals rounded half away from zero to a 32-bit integer (overflow is an error)."""
    return _per_band(spark, data_dir).select("categoria", M.rounded_total("balance_sum", "int").alias("saldo_total"))


def cast_ratio_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance per funded user as decimal(19,2)."""
    return finish_report(_per_band(spark, data_dir)).select("categoria", "saldo_medio")


def order_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report day's bands in band order, the NULL band last."""
    return order_report(_per_band(spark, data_dir).select("categoria"))
