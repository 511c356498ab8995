"""The inactivity report: money left in accounts, grouped by how long they have been idle.

For one snapshot day (or every day), eligible rows are labelled with an
inactivity band and aggregated per band: users, funded users, total balance
and total balance per funded user. The plan is a single scan with pushed
filters, a partial aggregate per task (a handful of rows per band leave each
task, so a band holding most rows cannot skew the shuffle), one small hash
exchange and a final aggregate. The result has one row per band and group,
so it is bounded by the number of bands times the number of groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.functions import measures as M
from idlefunds.functions.bands import DEFAULT_BANDS, Band, band_label, band_position
from idlefunds.operators.eligibility import eligible_rows

REPORT_COLUMNS = ("categoria", "total_usuarios", "usuarios_com_saldo", "saldo_total", "saldo_medio")


def labelled_rows(
    snapshot: DataFrame,
    day: str | dt.date | None,
    bands: tuple[Band, ...] = DEFAULT_BANDS,
    keep: Sequence[str] = ("fox_id", "balance"),
) -> DataFrame:
    """Eligible rows with their band label in ``categoria``."""
    return eligible_rows(snapshot, day).select(*keep, band_label("days_inactive", bands).alias("categoria"))


def band_aggregates(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (``by``, band): users, funded users and the exact balance sum (``balance_sum``)."""
    return rows.groupBy(*by, "categoria").agg(
        M.count_users("fox_id").alias("total_usuarios"),
        M.count_funded_users("fox_id", "balance").alias("usuarios_com_saldo"),
        M.sum_balance("balance").alias("balance_sum"),
    )


def finish_report(
    aggregates: DataFrame,
    by: Sequence[str] = (),
    total_type: str = "int",
    on_zero: str = "error",
) -> DataFrame:
    """Round the exact aggregates into the report's output columns."""
    return aggregates.select(
        *by,
        "categoria",
        "total_usuarios",
        "usuarios_com_saldo",
        M.rounded_total("balance_sum", total_type).alias("saldo_total"),
        M.balance_per_funded_user("balance_sum", "usuarios_com_saldo", on_zero).alias("saldo_medio"),
    )


def order_report(report: DataFrame, by: Sequence[str] = (), bands: tuple[Band, ...] = DEFAULT_BANDS) -> DataFrame:
    """Order by the ``by`` columns, then band order, the NULL band last.

    The report holds one row per band and group, so it is gathered into a
    single sorted partition instead of paying for a sampled range shuffle.
    Gathering is a step of its own, so that the aggregation before it stays parallel.
    """
    keys: list[Column] = [F.col(c).asc_nulls_last() for c in by]
    keys.append(band_position("categoria", bands).asc_nulls_last())
    return report.repartition(1).sortWithinPartitions(*keys)


def inactivity_report(
    snapshot: DataFrame,
    day: str | dt.date | None,
    bands: tuple[Band, ...] = DEFAULT_BANDS,
    total_type: str = "int",
    on_zero: str = "error",
    by: Sequence[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """The report for ``day`` (or every non-NULL snapshot date when ``day`` is None).

    ``by`` splits the report by further columns of ``snapshot``;
    ``total_type`` is ``"int"`` (fails beyond 32 bits) or ``"bigint"``;
    ``on_zero`` is ``"error"`` or ``"null"`` for a band with a balance but no
    funded user. Only bands with at least one eligible row appear.
    """
    rows = labelled_rows(snapshot, day, bands, keep=(*by, "fox_id", "balance"))
    report = finish_report(band_aggregates(rows, by), by, total_type, on_zero)
    return order_report(report, by, bands) if ordered else report


def exact_report(snapshot: DataFrame, day: str | dt.date | None, bands: tuple[Band, ...] = DEFAULT_BANDS) -> DataFrame:
    """Per band, the unrounded totals used for reconciliation.

    ``saldo_total_exact`` is the exact sum of non-NULL balances (NULL when
    there are none), ``negative_balance_total`` the exact sum of overdrafts
    (0.00 when none) and ``rows_null_balance`` the eligible rows without a
    balance. Band totals add up exactly to the day's total.
    """
    rows = labelled_rows(snapshot, day, bands)
    return rows.groupBy("categoria").agg(
        M.count_users("fox_id").alias("total_usuarios"),
        M.count_funded_users("fox_id", "balance").alias("usuarios_com_saldo"),
        M.sum_balance("balance").alias("saldo_total_exact"),
        M.sum_or_zero(F.when(F.col("balance") < 0, F.col("balance"))).alias("negative_balance_total"),
        M.count_where(F.col("balance").isNull()).alias("rows_null_balance"),
    )


def band_share(snapshot: DataFrame, day: str | dt.date | None, bands: tuple[Band, ...] = DEFAULT_BANDS) -> DataFrame:
    """Each band's share of the day's users and of the day's exact balance.

    The day totals come from a window over the per-band rows, which number at
    most the bands plus one.
    """
    per_band = band_aggregates(labelled_rows(snapshot, day, bands))
    whole_day = F.lit(1).cast(T.IntegerType())
    everything = Window.partitionBy(whole_day)
    users_all = F.sum("total_usuarios").over(everything)
    balance_all = F.sum("balance_sum").over(everything)
    return per_band.select(
        "categoria",
        F.when(users_all == 0, F.lit(None).cast("double"))
        .otherwise(F.col("total_usuarios").cast("double") / users_all.cast("double"))
        .alias("user_share"),
        F.when(balance_all == 0, F.lit(None).cast("double"))
        .otherwise(F.col("balance_sum").cast("double") / balance_all.cast("double"))
        .alias("balance_share"),
    )
